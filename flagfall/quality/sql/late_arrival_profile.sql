WITH lags AS (
    SELECT _etl_extract_dt AS load_ts, date_diff('month', tpep_pickup_datetime, _etl_extract_dt)::INT AS months_late,
           count(*) AS row_count, count(DISTINCT tpep_pickup_datetime::DATE) AS pickup_days
    FROM raw
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY load_ts) AS load_share,
       coalesce(months_late = (
           SELECT months_late FROM lags WHERE load_ts = l.load_ts AND months_late IS NOT NULL
           ORDER BY row_count DESC, months_late LIMIT 1
       ), false) AS is_main_month
FROM lags l
