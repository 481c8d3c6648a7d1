SELECT {trip_key}, _etl_extract_dt, total_amount, trip_distance, pu_location_id, do_location_id,
       if(vendor_id IS NULL, 1, count(*) OVER (PARTITION BY {trip_key})) AS copies
FROM staging
QUALIFY vendor_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY {trip_key}
    ORDER BY _etl_extract_dt DESC, total_amount DESC, trip_distance DESC, pu_location_id DESC, do_location_id DESC
)
