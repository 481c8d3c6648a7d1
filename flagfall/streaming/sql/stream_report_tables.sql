SELECT if(trip_hour IS NULL, 'daily', 'hourly') AS report, trip_day::TIMESTAMP AS trip_date, trip_hour,
       count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance,
       avg(trip_distance / trip_duration * 60) FILTER (seconds > 0) AS avg_speed_mph
FROM trips
GROUP BY GROUPING SETS (trip_day, trip_hour)
