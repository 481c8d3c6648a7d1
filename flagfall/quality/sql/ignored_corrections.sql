WITH held AS (
    FROM (SELECT DISTINCT {trip_columns} FROM raw) QUALIFY count(*) OVER (PARTITION BY {raw_key}) = 1
), sent AS (
    FROM (SELECT DISTINCT {trip_columns} FROM current_rows) QUALIFY count(*) OVER (PARTITION BY {raw_key}) = 1
)
SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, concat_ws(',',
    if(held.airport_fee IS DISTINCT FROM sent.airport_fee, 'airport_fee', NULL),
    if(held.cbd_congestion_fee IS DISTINCT FROM sent.cbd_congestion_fee, 'cbd_congestion_fee', NULL),
    if(held.congestion_surcharge IS DISTINCT FROM sent.congestion_surcharge, 'congestion_surcharge', NULL),
    if(held.dolocationid IS DISTINCT FROM sent.dolocationid, 'dolocationid', NULL),
    if(held.extra IS DISTINCT FROM sent.extra, 'extra', NULL),
    if(held.fare_amount IS DISTINCT FROM sent.fare_amount, 'fare_amount', NULL),
    if(held.improvement_surcharge IS DISTINCT FROM sent.improvement_surcharge, 'improvement_surcharge', NULL),
    if(held.mta_tax IS DISTINCT FROM sent.mta_tax, 'mta_tax', NULL),
    if(held.passenger_count IS DISTINCT FROM sent.passenger_count, 'passenger_count', NULL),
    if(held.payment_type IS DISTINCT FROM sent.payment_type, 'payment_type', NULL),
    if(held.pulocationid IS DISTINCT FROM sent.pulocationid, 'pulocationid', NULL),
    if(held.ratecodeid IS DISTINCT FROM sent.ratecodeid, 'ratecodeid', NULL),
    if(held.store_and_fwd_flag IS DISTINCT FROM sent.store_and_fwd_flag, 'store_and_fwd_flag', NULL),
    if(held.tip_amount IS DISTINCT FROM sent.tip_amount, 'tip_amount', NULL),
    if(held.tolls_amount IS DISTINCT FROM sent.tolls_amount, 'tolls_amount', NULL),
    if(held.total_amount IS DISTINCT FROM sent.total_amount, 'total_amount', NULL),
    if(held.trip_distance IS DISTINCT FROM sent.trip_distance, 'trip_distance', NULL)
) AS changed_columns, held.total_amount AS held_total, sent.total_amount AS landed_total
FROM held JOIN sent USING ({raw_key})
WHERE changed_columns <> ''
