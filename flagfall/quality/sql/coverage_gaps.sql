WITH daily AS (
    SELECT d::DATE AS d, count(trip_day) AS n
    FROM generate_series(DATE '2023-11-01', DATE '2025-02-28', INTERVAL 1 DAY) AS period(d)
    LEFT JOIN trips ON trip_day = d
    GROUP BY ALL
), thin AS (
    SELECT *, (SELECT list(n ORDER BY n)[(count(*) + 1) // 2] FROM daily) AS usual_trips
    FROM daily
    WHERE n = 0 OR n < usual_trips / 2
)
SELECT min(d) AS gap_start, max(d) AS gap_end, count(*)::INT AS gap_days, (count(*) FILTER (n = 0))::INT AS empty_days,
       sum(n)::BIGINT AS trips_found, usual_trips
FROM (SELECT *, (SELECT max(d) FROM daily WHERE d < t.d AND d NOT IN (SELECT d FROM thin)) AS last_full_day FROM thin t)
GROUP BY last_full_day, usual_trips
