SELECT _etl_extract_dt AS load_ts, vendorid AS vendor_id, count(*) AS row_count,
       count(*) FILTER (NOT {is_valid}) AS rejected_rows, rejected_rows / row_count AS reject_rate,
       count(*) FILTER ({is_valid} AND (
           vendorid + payment_type + extra + mta_tax + improvement_surcharge + tip_amount + tolls_amount IS NULL
           OR date_trunc('second', tpep_pickup_datetime) = date_trunc('second', tpep_dropoff_datetime)
       )) AS failing_rows
FROM raw
GROUP BY load_ts, vendor_id
