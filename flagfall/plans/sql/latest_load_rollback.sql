WITH latest AS (
    SELECT date_trunc('second', max(_etl_extract_dt)) FROM raw
), layers AS (
    SELECT 'raw' AS layer, {raw_key}, _etl_extract_dt FROM raw WHERE _etl_extract_dt < (FROM latest)
    UNION ALL SELECT 'staging', {trip_key}, _etl_extract_dt FROM staging WHERE _etl_extract_dt < (FROM latest)
)
SELECT layer, _etl_extract_dt AS load_ts, count(*) AS row_count, count(*) FILTER (NOT {has_key}) AS null_key_rows,
       max(tpep_pickup_datetime) AS last_pickup
FROM layers
GROUP BY ALL
