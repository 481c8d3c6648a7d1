SELECT vendor_id, charge, count(*) AS due_trips, count(*) FILTER (paid IS NULL) AS missing_trips,
       count(*) FILTER (paid <> due) AS wrong_trips, coalesce(sum(due - paid), 0)::DECIMAL(18, 2) AS shortfall
FROM (
    FROM trips_in_cents
    UNPIVOT INCLUDE NULLS (paid FOR charge IN (mta_tax, improvement_surcharge, airport_fee, congestion_surcharge))
)
JOIN (VALUES ('mta_tax', 0.50, NULL), ('improvement_surcharge', 0.30, NULL), ('airport_fee', 5.00, 'airport'),
             ('congestion_surcharge', 2.50, 'congestion')) AS levies(charge, due, kind) USING (charge)
LEFT JOIN zones p ON p.location_id = pu_location_id
LEFT JOIN zones d ON d.location_id = do_location_id
WHERE kind IS NULL OR kind IN (p.zone_kind, d.zone_kind)
GROUP BY ALL
