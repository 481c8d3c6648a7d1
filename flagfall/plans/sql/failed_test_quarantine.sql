SELECT {trip_key}, _etl_extract_dt, total_amount, concat_ws(',',
    if(extra IS NULL, 'extra', NULL),
    if(improvement_surcharge IS NULL, 'improvement_surcharge', NULL),
    if(mta_tax IS NULL, 'mta_tax', NULL),
    if(payment_type IS NULL, 'payment_type', NULL),
    if(tip_amount IS NULL, 'tip_amount', NULL),
    if(tolls_amount IS NULL, 'tolls_amount', NULL),
    if(seconds = 0, 'trip_speed', NULL),
    if(vendor_id IS NULL, 'vendor_id', NULL)
) AS failed_columns
FROM trips
WHERE failed_columns <> ''
