SELECT pickup_month, vendor_id, count(*) AS total_trips, count(*) FILTER (gap > 0) AS over_trips,
       count(*) FILTER (gap < 0) AS under_trips, sum(gap)::DECIMAL(18, 2) AS net_gap,
       max(abs(gap))::DECIMAL(18, 2) AS largest_gap
FROM (
    SELECT *, total_amount - list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                                       congestion_surcharge, airport_fee, cbd_congestion_fee]) AS gap
    FROM trips_in_cents
)
GROUP BY ALL
