WITH pieces AS (
    SELECT h, greatest(pickup_second, h) AS begins, least(dropoff_second, h + 3600) AS ends
    FROM (
        SELECT *, unnest(range(floor(pickup_second / 3600)::BIGINT * 3600, dropoff_second, 3600)) AS h
        FROM trips WHERE seconds BETWEEN 1 AND 86400
    )
), crowds AS (
    SELECT h, instant, count(*) AS under_way
    FROM (SELECT DISTINCT h, begins AS instant FROM pieces) JOIN pieces USING (h)
    WHERE begins <= instant AND instant < ends
    GROUP BY ALL
)
SELECT make_timestamp(h * 1000000) AS hour_start, count(*) AS active_trips,
       sum(ends - begins)::BIGINT AS occupied_seconds,
       (SELECT max(under_way) FROM crowds WHERE crowds.h = pieces.h) AS peak_concurrent
FROM pieces
GROUP BY h
