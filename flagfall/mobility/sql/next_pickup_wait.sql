SELECT location_id, dropoff_hour, count(*) AS dropoffs, count(*) FILTER (waited <= 3600) AS matched_dropoffs,
       avg(waited) FILTER (waited <= 3600) AS avg_wait_seconds, max(waited) FILTER (waited <= 3600) AS max_wait_seconds
FROM (
    SELECT done.do_location_id AS location_id, hour(done.tpep_dropoff_datetime)::INT AS dropoff_hour,
           coming.pickup_second - done.dropoff_second AS waited
    FROM trips done
    ASOF LEFT JOIN trips coming
        ON coming.pu_location_id = done.do_location_id AND coming.pickup_second > done.dropoff_second
)
GROUP BY ALL
