SELECT _etl_extract_dt AS load_ts, count(*) AS raw_rows,
       count(*) - count(*) FILTER (fare_amount >= 0) AS bad_fare,
       count(*) - count(*) FILTER (total_amount >= 0) AS bad_total,
       count(*) - count(*) FILTER (tpep_pickup_datetime < tpep_dropoff_datetime) AS bad_time_order,
       count(*) - count(*) FILTER (trip_distance BETWEEN 0.1 AND 100) AS bad_distance,
       count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS bad_location,
       count(*) FILTER ({is_valid}) AS valid_rows,
       count(*) FILTER (NOT {has_key}) AS null_key_rows,
       (load_ts::DATE - lag(load_ts::DATE) OVER (ORDER BY load_ts))::INT AS days_since_previous,
       count(*) / lag(count(*)) OVER (ORDER BY load_ts) AS volume_ratio
FROM raw
GROUP BY load_ts
