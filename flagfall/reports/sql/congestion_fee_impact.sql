WITH sided AS (
    SELECT trips.*, tpep_pickup_datetime >= '2025-01-01' AS is_after,
           if(p.zone_kind = 'congestion' OR d.zone_kind = 'congestion', 'congestion', 'other') AS zone_group
    FROM trips
    LEFT JOIN zones p ON p.location_id = pu_location_id
    LEFT JOIN zones d ON d.location_id = do_location_id
    WHERE seconds BETWEEN 60 AND 10800
), figures AS (
    SELECT zone_group, count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
           sum(trip_distance) FILTER (NOT is_after) * 3600 / sum(seconds) FILTER (NOT is_after) AS mph_before,
           sum(trip_distance) FILTER (is_after) * 3600 / sum(seconds) FILTER (is_after) AS mph_after,
           mph_after / mph_before AS speed_ratio,
           coalesce(sum(cbd_congestion_fee) FILTER (is_after), 0) AS fee_collected
    FROM sided
    GROUP BY zone_group
)
SELECT f.* EXCLUDE (fee_collected), f.speed_ratio / other.speed_ratio AS relative_ratio, f.fee_collected
FROM figures f LEFT JOIN figures other ON f.zone_group <> other.zone_group
