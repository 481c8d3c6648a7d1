WITH old_side AS (
    SELECT {trip_columns} FROM raw
), new_side AS (
    SELECT {trip_columns} FROM current_rows WHERE file_name = 'yellow_tripdata_2025-02.parquet'
)
SELECT tpep_pickup_datetime::DATE AS trip_day, count(*) FILTER (fate = 'kept') AS kept_rows,
       count(*) FILTER (fate = 'added') AS added_rows, count(*) FILTER (fate = 'withdrawn') AS withdrawn_rows
FROM (
    SELECT 'kept' AS fate, * FROM (FROM old_side INTERSECT ALL FROM new_side)
    UNION ALL SELECT 'added', * FROM (FROM new_side EXCEPT ALL FROM old_side)
    UNION ALL SELECT 'withdrawn', * FROM (FROM old_side EXCEPT ALL FROM new_side)
)
WHERE date_trunc('month', tpep_pickup_datetime) = '2025-02-01'
GROUP BY ALL
