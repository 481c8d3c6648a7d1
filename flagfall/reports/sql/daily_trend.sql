WITH daily AS (SELECT trip_day, count(*) AS n, sum(total_amount) AS revenue FROM trips GROUP BY ALL)
SELECT trip_day, n AS total_trips, revenue AS total_revenue,
       (SELECT sum(n) / 7 FROM daily WHERE trip_day BETWEEN d.trip_day - 6 AND d.trip_day) AS trips_7d_avg,
       (SELECT sum(revenue) FROM daily WHERE trip_day BETWEEN date_trunc('month', d.trip_day) AND d.trip_day)
           AS revenue_month_to_date,
       n / (SELECT n FROM daily WHERE trip_day = d.trip_day - 7) AS week_ratio,
       n / (SELECT n FROM daily WHERE trip_day = d.trip_day - 364) AS year_ratio
FROM daily d
