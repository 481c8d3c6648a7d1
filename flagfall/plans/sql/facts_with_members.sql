SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
       trip_day, isodow(trip_day)::INT AS trip_weekday,
       pu_location_id, origin.zone_name AS pu_zone_name, origin.district AS pu_district,
       do_location_id, destination.zone_name AS do_zone_name, destination.district AS do_district,
       vendor_id, payment_type, ratecode_id, store_and_fwd_flag
FROM trips
LEFT JOIN zones origin ON origin.location_id = pu_location_id
LEFT JOIN zones destination ON destination.location_id = do_location_id
