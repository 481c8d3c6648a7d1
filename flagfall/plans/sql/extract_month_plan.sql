SELECT file_month, file_name, if(last_modified IS NULL, 'fetch', 'skip') AS action, size_bytes
FROM (
    SELECT m::DATE AS file_month, strftime(m, 'yellow_tripdata_%Y-%m.parquet') AS file_name
    FROM generate_series(DATE '2023-11-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS months(m)
)
LEFT JOIN file_listing USING (file_name)
