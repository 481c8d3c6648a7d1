WITH usual AS (
    SELECT pu_location_id AS pulocationid, do_location_id AS dolocationid,
           list_sort(list(trip_distance))[(count(*) + 1) // 2] AS miles,
           list_sort(list(seconds))[(count(*) + 1) // 2] AS usual_seconds
    FROM trips
    WHERE seconds BETWEEN 60 AND 10800
    GROUP BY pu_location_id, do_location_id
    HAVING count(*) >= 5
), repaired AS (
    SELECT * REPLACE (
        if(reasons = 'distance', miles, trip_distance) AS trip_distance,
        if(reasons = 'distance', tpep_dropoff_datetime, tpep_pickup_datetime + to_seconds(usual_seconds))
            AS tpep_dropoff_datetime
    )
    FROM (SELECT *, {broken_rules} AS reasons FROM raw) JOIN usual USING (pulocationid, dolocationid)
    WHERE reasons IN ('distance', 'time_order') AND fare_amount > 0 AND tpep_pickup_datetime IS NOT NULL
)
SELECT {as_staging_columns}, if(reasons = 'distance', 'trip_distance', 'tpep_dropoff_datetime') AS estimated_column
FROM repaired
