SELECT isodow(trip_day)::INT AS trip_weekday, trip_hour, count(*) AS total_trips,
       count(DISTINCT trip_day) AS active_days, sum(total_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY trip_weekday) AS weekday_share,
       avg(trip_distance / trip_duration * 60) FILTER (seconds > 0) AS avg_speed_mph
FROM trips
GROUP BY trip_weekday, trip_hour
