SELECT {trip_columns}, NULL::TIMESTAMP AS _etl_extract_dt FROM legacy_rows
UNION ALL
SELECT {trip_columns}, TIMESTAMP '2025-07-01' FROM current_rows ANTI JOIN legacy_rows USING ({raw_key})
