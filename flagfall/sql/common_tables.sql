WITH RECURSIVE raw AS (
    SELECT {as_raw_columns}, _etl_extract_dt AS _etl_extract_dt FROM raw_trips
), staging AS (
    SELECT {as_staging_columns} FROM raw WHERE {is_valid}
), trips AS (
    SELECT *,
           tpep_pickup_datetime::DATE AS trip_day,
           date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           hour(tpep_pickup_datetime)::INT AS trip_hour,
           floor(epoch(tpep_pickup_datetime))::BIGINT AS pickup_second,
           floor(epoch(tpep_dropoff_datetime))::BIGINT AS dropoff_second,
           dropoff_second - pickup_second AS seconds
    FROM staging
), trips_in_cents AS (
    SELECT {trip_key}, _etl_extract_dt, trip_day, pickup_month, pu_location_id, do_location_id,
           COLUMNS('_amount$|_surcharge$|_fee$|^extra$|^mta_tax$')::VARCHAR::DECIMAL(18, 2)
    FROM trips
), not_null_tests AS (
    SELECT column_name, rows_checked, rows_checked - filled AS failures
    FROM (
        SELECT count(*) AS rows_checked,
               count(COLUMNS(* EXCLUDE (airport_fee, ratecode_id, _etl_extract_dt, cbd_congestion_fee,
                                        congestion_surcharge, passenger_count, store_and_fwd_flag, tip_ratio_pct)))
        FROM staging
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (rows_checked))))
), spellings AS (
    SELECT DISTINCT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS spelling FROM landed_text
), readings AS (
    SELECT spelling, trim(spelling, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[0-9]+') THEN try_cast(bare AS BIGINT) END AS ticks,
           CASE WHEN ticks < 31536000000 THEN make_timestamp(ticks * 1000000)
                WHEN ticks < 31536000000000 THEN make_timestamp(ticks * 1000)
                WHEN ticks < 31536000000000000 THEN make_timestamp(ticks)
                WHEN ticks IS NOT NULL THEN make_timestamp(ticks // 1000)
                WHEN regexp_full_match(bare, '\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                     AND length(bare) <= 29 AND bare >= '0001' THEN try_cast(left(bare, 26) AS TIMESTAMP)
           END AS reading
    FROM spellings
), current_rows AS (
    SELECT file_name, {as_raw_columns} FROM landed_trips
), legacy_rows AS (
    SELECT file_name, {as_raw_columns} FROM (SELECT *, NULL AS cbd_congestion_fee FROM landed_legacy)
), text_rows AS (
    SELECT file_name, {as_raw_columns}
    FROM (
        SELECT t.* REPLACE (p.reading AS tpep_pickup_datetime, d.reading AS tpep_dropoff_datetime)
        FROM landed_text t
        LEFT JOIN readings p ON p.spelling = t.tpep_pickup_datetime
        LEFT JOIN readings d ON d.spelling = t.tpep_dropoff_datetime
    )
), landed AS (
    FROM current_rows UNION ALL FROM legacy_rows UNION ALL FROM text_rows
), unseen AS (
    SELECT {trip_columns}, TIMESTAMP '2025-07-01' AS _etl_extract_dt FROM landed ANTI JOIN raw USING ({raw_key})
), stored_columns AS (
    SELECT layout, column_name AS spelled, lower(column_name) AS column_name,
           CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS column_type
    FROM (
        SELECT 'raw_trips' AS layout, * FROM (DESCRIBE raw_trips)
        UNION ALL SELECT 'landed_trips', * FROM (DESCRIBE landed_trips)
        UNION ALL SELECT 'landed_legacy', * FROM (DESCRIBE landed_legacy)
        UNION ALL SELECT 'landed_text', * FROM (DESCRIBE landed_text)
    )
    WHERE lower(column_name) NOT IN ('file_name', '_etl_extract_dt')
), filled_values AS (
    SELECT layout, file_name, file_rows, lower(name) AS column_name, filled
    FROM (
        SELECT 'landed_trips' AS layout, file_name, count(*) AS file_rows, count(COLUMNS(* EXCLUDE (file_name)))
        FROM landed_trips GROUP BY file_name
        UNION ALL BY NAME
        SELECT 'landed_legacy' AS layout, file_name, count(*) AS file_rows, count(COLUMNS(* EXCLUDE (file_name)))
        FROM landed_legacy GROUP BY file_name
        UNION ALL BY NAME
        SELECT 'landed_text' AS layout, file_name, count(*) AS file_rows, count(COLUMNS(* EXCLUDE (file_name)))
        FROM landed_text GROUP BY file_name
    ) UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (layout, file_name, file_rows))))
)
