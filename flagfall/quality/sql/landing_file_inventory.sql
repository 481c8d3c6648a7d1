WITH files AS (
    SELECT file_name, size_bytes, last_modified,
           CASE WHEN regexp_full_match(file_name, 'yellow_tripdata_\d\d\d\d-(0[1-9]|1[0-2])\.parquet')
                THEN (file_name[17:23] || '-01')::DATE END AS file_month
    FROM file_listing FULL JOIN (SELECT DISTINCT file_name FROM landed) USING (file_name)
)
SELECT files.*, count(landed.file_name) AS row_count,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
       count(landed.file_name) - count(tpep_pickup_datetime) AS no_pickup_rows,
       count(*) FILTER (date_trunc('month', tpep_pickup_datetime) <> file_month) AS outside_month_rows
FROM files LEFT JOIN landed ON files.file_name = landed.file_name
GROUP BY ALL
