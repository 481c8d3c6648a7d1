SELECT pickup_month,
       (row_number() OVER (PARTITION BY pickup_month ORDER BY count(*) DESC, pu_location_id, do_location_id))::INT
           AS route_rank,
       pu_location_id, do_location_id, p.zone_name AS pickup_zone, d.zone_name AS dropoff_zone,
       count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(trip_distance) AS avg_trip_distance
FROM trips
LEFT JOIN zones p ON p.location_id = pu_location_id
LEFT JOIN zones d ON d.location_id = do_location_id
GROUP BY pickup_month, pu_location_id, do_location_id, pickup_zone, dropoff_zone
QUALIFY route_rank <= 10
