SELECT trip_day::TIMESTAMP AS trip_date, count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance,
       sum(total_amount) AS total_revenue, max(_etl_extract_dt) AS last_load
FROM (FROM trips QUALIFY vendor_id IS NULL OR _etl_extract_dt = max(_etl_extract_dt) OVER (PARTITION BY {trip_key}))
GROUP BY ALL
