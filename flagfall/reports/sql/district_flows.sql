SELECT p.district AS from_district, d.district AS to_district, count(*) AS total_trips,
       count(DISTINCT (pu_location_id, do_location_id)) AS routes, avg(trip_distance) AS avg_trip_distance,
       sum(total_amount) AS total_revenue, count(*) / sum(count(*)) OVER (PARTITION BY p.district) AS origin_share
FROM trips
LEFT JOIN zones p ON p.location_id = pu_location_id
LEFT JOIN zones d ON d.location_id = do_location_id
GROUP BY p.district, d.district
