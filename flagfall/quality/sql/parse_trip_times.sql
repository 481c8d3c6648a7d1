SELECT vendorid AS vendor_id, tpep_pickup_datetime AS pickup_text, tpep_dropoff_datetime AS dropoff_text,
       p.reading AS pickup_ts, d.reading AS dropoff_ts,
       date_diff('second', date_trunc('second', p.reading), date_trunc('second', d.reading)) AS elapsed_seconds
FROM landed_text
LEFT JOIN readings p ON p.spelling = tpep_pickup_datetime
LEFT JOIN readings d ON d.spelling = tpep_dropoff_datetime
