WITH stamped AS (
    SELECT *, TIMESTAMP '2025-07-01' + to_minutes(dense_rank() OVER (ORDER BY file_name) - 1) AS _etl_extract_dt
    FROM landed
), appended AS (
    SELECT {trip_columns}, _etl_extract_dt FROM stamped ANTI JOIN raw USING ({raw_key})
    QUALIFY NOT {has_key} OR file_name = min(file_name) OVER (PARTITION BY {raw_key})
)
SELECT {as_staging_columns} FROM (FROM raw UNION ALL FROM appended) WHERE {is_valid}
