SELECT * EXCLUDE (run)
FROM (SELECT *, (_etl_extract_dt >= '2024-09-15')::INT + (_etl_extract_dt >= '2025-01-15')::INT AS run FROM staging)
QUALIFY min(run) OVER () = 0 AND (vendor_id IS NULL OR run = max(run) OVER (PARTITION BY {trip_key}))
