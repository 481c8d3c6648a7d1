vendorid AS vendorid, tpep_pickup_datetime AS tpep_pickup_datetime, tpep_dropoff_datetime AS tpep_dropoff_datetime,
passenger_count::DOUBLE AS passenger_count, trip_distance AS trip_distance, ratecodeid::DOUBLE AS ratecodeid,
store_and_fwd_flag AS store_and_fwd_flag, pulocationid AS pulocationid, dolocationid AS dolocationid,
payment_type::BIGINT AS payment_type, fare_amount AS fare_amount, extra AS extra, mta_tax AS mta_tax,
tip_amount AS tip_amount, tolls_amount AS tolls_amount, improvement_surcharge AS improvement_surcharge,
total_amount AS total_amount, congestion_surcharge AS congestion_surcharge, airport_fee AS airport_fee,
cbd_congestion_fee::DOUBLE AS cbd_congestion_fee
