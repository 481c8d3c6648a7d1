WITH shares AS (
    SELECT pickup_month, feature, coalesce(seen::VARCHAR, 'none') AS seen,
           (sum(count(*)) OVER (PARTITION BY pickup_month, feature))::BIGINT AS n, count(*) / n AS share
    FROM (
        SELECT pickup_month, unnest(['vendor', 'payment', 'pickup_zone', 'miles']) AS feature,
               unnest([vendor_id, payment_type, pu_location_id, floor(trip_distance)::BIGINT]) AS seen
        FROM trips
    )
    GROUP BY 1, 2, 3
)
SELECT pickup_month, feature, max(this.n) AS month_trips, max(past.n) AS previous_trips,
       sum(abs(coalesce(this.share, 0) - coalesce(past.share, 0))) / 2 AS drift,
       count(*) FILTER (past.n IS NULL) AS new_values
FROM shares this
FULL JOIN (SELECT * REPLACE ((pickup_month + INTERVAL 1 MONTH)::DATE AS pickup_month) FROM shares) past
    USING (pickup_month, feature, seen)
GROUP BY pickup_month, feature
HAVING month_trips > 0 AND previous_trips > 0
