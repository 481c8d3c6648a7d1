SELECT {trip_key}, pu_location_id, do_location_id, fare_amount, route_trips, median_fare,
       if(fare_amount > median_fare, 'high', 'low') AS direction
FROM trips
JOIN (
    SELECT pu_location_id, do_location_id, count(*) AS route_trips,
           list(fare_amount ORDER BY fare_amount)[(count(*) + 1) // 2] AS median_fare
    FROM trips GROUP BY ALL
) USING (pu_location_id, do_location_id)
WHERE route_trips >= 5 AND median_fare > 0 AND fare_amount NOT BETWEEN median_fare / 4 AND median_fare * 4
