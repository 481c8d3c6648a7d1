SELECT test, rows_checked, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN failures * 100 <= rows_checked THEN 'warn' ELSE 'fail' END AS status
FROM (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (payment_type NOT BETWEEN 0 AND 4) AS accepted_values_payment_type,
           count(*) FILTER (ratecode_id NOT IN (1, 2, 3, 4, 5, 99)) AS accepted_values_ratecode_id,
           count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS accepted_values_store_and_fwd_flag,
           count(*) FILTER (passenger_count NOT BETWEEN 1 AND 9) AS accepted_range_passenger_count,
           count(*) FILTER (seconds NOT BETWEEN 60 AND 10800) AS accepted_range_trip_duration,
           count(*) FILTER (trip_speed NOT BETWEEN 1 AND 90) AS accepted_range_trip_speed,
           count(*) FILTER (tip_ratio_pct NOT BETWEEN 0 AND 100) AS accepted_range_tip_ratio_pct,
           count(*) FILTER (pu_location_id NOT IN (SELECT location_id FROM zones)) AS listed_zone_pu_location_id,
           count(*) FILTER (do_location_id NOT IN (SELECT location_id FROM zones)) AS listed_zone_do_location_id,
           count(vendor_id) - count(DISTINCT ({trip_key})) FILTER (vendor_id IS NOT NULL) AS unique_trip_key
    FROM trips
) UNPIVOT (failures FOR test IN (COLUMNS(* EXCLUDE (rows_checked))))
