SELECT trip_end, location_id, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       min(_etl_extract_dt) AS first_load, max(_etl_extract_dt) AS last_load
FROM (
    SELECT 'pickup' AS trip_end, pu_location_id AS location_id, * FROM trips
    UNION ALL SELECT 'dropoff', do_location_id, * FROM trips
)
WHERE location_id NOT IN (SELECT location_id FROM zones)
GROUP BY ALL
