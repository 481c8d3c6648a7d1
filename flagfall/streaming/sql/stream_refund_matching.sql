SELECT {trip_key}, amount, charges, refunds, first_charge_load, first_refund_load
FROM (
    SELECT {trip_key}, total_amount AS amount, count(*) AS charges, min(_etl_extract_dt) AS first_charge_load
    FROM trips_in_cents GROUP BY ALL
)
JOIN (
    SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
           -total_amount::VARCHAR::DECIMAL(18, 2) AS amount, count(*) AS refunds,
           min(_etl_extract_dt) AS first_refund_load
    FROM raw WHERE total_amount < 0 GROUP BY ALL
) USING ({trip_key}, amount)
