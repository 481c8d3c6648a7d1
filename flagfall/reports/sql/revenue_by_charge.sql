SELECT pickup_month, charge, count(*) FILTER (paid <> 0) AS charged_trips,
       count(*) FILTER (paid IS NULL) AS missing_trips, coalesce(sum(paid), 0)::DECIMAL(18, 2) AS amount,
       amount::DOUBLE / nullif(sum(total_amount), 0)::DOUBLE AS revenue_share
FROM trips_in_cents UNPIVOT INCLUDE NULLS (paid FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge,
    airport_fee, cbd_congestion_fee
))
GROUP BY pickup_month, charge
