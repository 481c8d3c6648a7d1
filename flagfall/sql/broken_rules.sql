concat_ws(',',
    if(fare_amount >= 0, NULL, 'fare'),
    if(total_amount >= 0, NULL, 'total'),
    if(tpep_pickup_datetime < tpep_dropoff_datetime, NULL, 'time_order'),
    if(trip_distance BETWEEN 0.1 AND 100, NULL, 'distance'),
    if(pulocationid IS NULL, 'pickup_location', NULL),
    if(dolocationid IS NULL, 'dropoff_location', NULL)
)
