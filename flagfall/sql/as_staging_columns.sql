airport_fee, dolocationid AS do_location_id, pulocationid AS pu_location_id,
round(ratecodeid)::BIGINT AS ratecode_id, vendorid AS vendor_id,
date_trunc('second', _etl_extract_dt) AS _etl_extract_dt,
cbd_congestion_fee, congestion_surcharge, extra, fare_amount, improvement_surcharge, mta_tax,
round(passenger_count)::BIGINT AS passenger_count, payment_type, store_and_fwd_flag, tip_amount, tolls_amount,
total_amount, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
round((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60, 2) AS trip_duration,
round(trip_distance / nullif(
    round((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 3600, 6), 0
))::INT AS trip_speed,
CASE WHEN tip_amount <> 0 AND fare_amount <> 0
     THEN round((100 * tip_amount / fare_amount)::VARCHAR::DECIMAL(18, 6), 2)::DOUBLE END AS tip_ratio_pct
