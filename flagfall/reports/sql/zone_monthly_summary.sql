SELECT pickup_month, pu_location_id, zone_name, district, count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance, sum(total_amount) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month) AS month_share,
       (rank() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC))::INT AS trip_rank
FROM trips LEFT JOIN zones ON location_id = pu_location_id
GROUP BY pickup_month, pu_location_id, zone_name, district
