SELECT payment_type,
       if(tip_ratio_pct IS NULL, NULL, greatest(-5, least(50, floor(tip_ratio_pct / 5) * 5)))::INT AS tip_band,
       count(*) AS total_trips, count(*) / sum(count(*)) OVER (PARTITION BY payment_type) AS payment_share,
       avg(tip_ratio_pct) AS avg_tip_ratio_pct, avg(fare_amount) AS avg_fare
FROM trips
GROUP BY payment_type, tip_band
