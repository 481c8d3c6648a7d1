WITH centred AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, fare_amount, trip_distance,
           (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 AS mins,
           trip_distance - avg(trip_distance) OVER same_month AS x, mins - avg(mins) OVER same_month AS t
    FROM raw
    WHERE {is_valid} AND ratecodeid = 1 AND mins BETWEEN 1 AND 180
    WINDOW same_month AS (PARTITION BY pickup_month)
), fits AS (
    SELECT pickup_month, count(*) AS total_trips,
           CASE WHEN count(DISTINCT trip_distance) > 1 AND count(DISTINCT mins) > 1 AND abs(corr(x, t)) < 1 - 1e-12
                THEN sum(x * x) * sum(t * t) - sum(x * t) ** 2 END AS determinant,
           (sum(x * fare_amount) * sum(t * t) - sum(t * fare_amount) * sum(x * t)) / determinant AS per_mile,
           (sum(t * fare_amount) * sum(x * x) - sum(x * fare_amount) * sum(x * t)) / determinant AS per_minute,
           avg(fare_amount) - per_mile * avg(trip_distance) - per_minute * avg(mins) AS base_fare
    FROM centred
    GROUP BY pickup_month
    HAVING count(*) >= 30
)
SELECT pickup_month, total_trips, base_fare, per_mile, per_minute,
       sqrt(avg((fare_amount - base_fare - per_mile * trip_distance - per_minute * mins) ** 2)) AS rmse
FROM fits JOIN centred USING (pickup_month)
GROUP BY ALL
