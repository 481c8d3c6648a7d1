SELECT {as_staging_columns}
FROM (SELECT *, TIMESTAMP '2025-07-01' AS _etl_extract_dt FROM text_rows)
WHERE {is_valid}
