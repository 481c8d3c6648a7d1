SELECT grouping(pickup_month, vendor_id, payment_type)::INT AS rollup_level, pickup_month, vendor_id, payment_type,
       count(*) AS total_trips, avg(trip_distance) AS avg_trip_distance, sum(total_amount) AS total_revenue
FROM trips
GROUP BY CUBE (pickup_month, vendor_id, payment_type)
HAVING count(*) > 0
