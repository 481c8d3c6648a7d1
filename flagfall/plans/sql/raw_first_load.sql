SELECT {trip_columns}, TIMESTAMP '2025-07-01' AS _etl_extract_dt
FROM (FROM legacy_rows UNION ALL FROM current_rows)
