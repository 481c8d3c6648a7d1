SELECT pu_location_id, do_location_id, trip_hour // 6 AS day_part, count(*) AS total_trips,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM trips
GROUP BY ALL
