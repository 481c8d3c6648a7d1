WITH clocks AS (
    SELECT load_ts AS _etl_extract_dt, (
        SELECT max(trip_day) FROM trips WHERE _etl_extract_dt < load_ts AND tpep_pickup_datetime <= _etl_extract_dt
    ) AS clock_day
    FROM (SELECT DISTINCT _etl_extract_dt AS load_ts FROM trips)
)
SELECT trip_day, count(*) FILTER (NOT late) AS on_time_trips, count(*) FILTER (late) AS late_trips,
       sum(if(late, 0, total_amount)) AS on_time_revenue, sum(if(late, total_amount, 0)) AS late_revenue
FROM (SELECT *, coalesce(trip_day < clock_day - 7, false) AS late FROM trips JOIN clocks USING (_etl_extract_dt))
GROUP BY ALL
