WITH cells AS (
    FROM (SELECT _etl_extract_dt, COLUMNS(* EXCLUDE (
        _etl_extract_dt, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag
    ))::DOUBLE FROM raw)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (_etl_extract_dt))))
    UNION ALL BY NAME
    FROM (SELECT _etl_extract_dt, tpep_pickup_datetime, tpep_dropoff_datetime FROM raw)
    UNPIVOT INCLUDE NULLS (moment FOR column_name IN (tpep_pickup_datetime, tpep_dropoff_datetime))
    UNION ALL BY NAME
    SELECT _etl_extract_dt, 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS word FROM raw
)
SELECT _etl_extract_dt AS load_ts, column_name, count(*) AS row_count,
       count(*) - count(number) - count(moment) - count(word) AS null_count,
       count(DISTINCT number) + count(DISTINCT moment) + count(DISTINCT word) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time,
       max(length(word))::INT AS max_length
FROM cells
GROUP BY ALL
