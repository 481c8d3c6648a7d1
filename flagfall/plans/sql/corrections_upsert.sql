WITH versions AS (
    SELECT DISTINCT {trip_columns}, TIMESTAMP '2025-07-01' AS _etl_extract_dt FROM current_rows WHERE {is_valid}
), applied AS (
    SELECT {as_staging_columns} FROM versions WHERE {has_key} QUALIFY count(*) OVER (PARTITION BY {raw_key}) = 1
)
FROM staging ANTI JOIN applied USING ({trip_key})
UNION ALL
FROM applied
