SELECT {trip_columns}, min(_etl_extract_dt) AS _etl_extract_dt, count(*) AS copies
FROM raw
GROUP BY ALL
