WITH departures AS (
    SELECT pu_location_id AS location_id, trip_hour, count(*) AS n FROM trips GROUP BY ALL
), arrivals AS (
    SELECT do_location_id AS location_id, hour(tpep_dropoff_datetime)::INT AS trip_hour, count(*) AS n
    FROM staging GROUP BY ALL
)
SELECT location_id, trip_hour, coalesce(departures.n, 0) AS pickups, coalesce(arrivals.n, 0) AS dropoffs,
       dropoffs - pickups AS net_inflow,
       (sum(net_inflow) OVER (PARTITION BY location_id ORDER BY trip_hour))::BIGINT AS running_inflow
FROM (
    SELECT location_id, unnest(range(24))::INT AS trip_hour
    FROM (SELECT location_id FROM departures UNION SELECT location_id FROM arrivals)
)
LEFT JOIN departures USING (location_id, trip_hour)
LEFT JOIN arrivals USING (location_id, trip_hour)
