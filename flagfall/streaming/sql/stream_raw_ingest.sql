SELECT *, TIMESTAMP '2025-07-01' AS _etl_extract_dt
FROM current_rows ANTI JOIN raw USING ({raw_key})
QUALIFY NOT {has_key} OR file_name = min(file_name) OVER (PARTITION BY {raw_key})
