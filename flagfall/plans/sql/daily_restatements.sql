WITH counted AS (
    SELECT trip_day, load_ts, total_amount
    FROM (SELECT DISTINCT trip_day, _etl_extract_dt AS load_ts FROM trips)
    JOIN trips_in_cents USING (trip_day)
    WHERE _etl_extract_dt <= load_ts
    QUALIFY vendor_id IS NULL OR _etl_extract_dt = max(_etl_extract_dt) OVER (PARTITION BY load_ts, {trip_key})
), figures AS (
    SELECT trip_day, load_ts, count(*) AS total_trips, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
    FROM counted GROUP BY ALL
)
SELECT trip_day, load_ts, (row_number() OVER revisions)::INT AS revision, total_trips, total_revenue,
       total_trips - lag(total_trips, 1, 0) OVER revisions AS trips_change,
       (total_revenue - lag(total_revenue, 1, 0) OVER revisions)::DECIMAL(18, 2) AS revenue_change
FROM figures
WINDOW revisions AS (PARTITION BY trip_day ORDER BY load_ts)
