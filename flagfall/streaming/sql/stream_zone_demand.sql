SELECT pu_location_id, window_start, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(unnest([0, 30])) AS window_start
    FROM trips
)
GROUP BY ALL
