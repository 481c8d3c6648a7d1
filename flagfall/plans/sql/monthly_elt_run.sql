SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS trip_date, count(*) AS total_trips,
       avg(trip_distance) AS avg_trip_distance, sum(total_amount) AS total_revenue
FROM (FROM raw UNION ALL FROM unseen WHERE _etl_extract_dt > (SELECT max(_etl_extract_dt) FROM staging))
WHERE {is_valid}
GROUP BY ALL
