coalesce(fare_amount >= 0 AND total_amount >= 0 AND tpep_pickup_datetime < tpep_dropoff_datetime
         AND trip_distance BETWEEN 0.1 AND 100 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL, false)
