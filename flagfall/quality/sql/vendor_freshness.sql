WITH credible AS (
    SELECT vendor_id, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS trips,
           min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
           max(_etl_extract_dt) AS last_load
    FROM trips
    WHERE vendor_id IS NOT NULL AND tpep_pickup_datetime <= _etl_extract_dt
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(hour, 1, 'infinity') OVER in_order AS next_hour, lead(first_pickup) OVER in_order AS next_pickup,
           sum(trips) OVER (PARTITION BY vendor_id) AS own, sum(trips) OVER () AS everyone
    FROM credible
    WINDOW in_order AS (PARTITION BY vendor_id ORDER BY hour)
), silences AS (
    SELECT *, coalesce(
        (SELECT sum(trips) FROM credible c WHERE c.hour > gaps.hour AND c.hour < gaps.next_hour)
        * (own / nullif(everyone - own, 0)), 0
    ) AS missed
    FROM gaps
)
SELECT vendor_id, own::BIGINT AS total_trips, max(last_load) OVER vendor AS last_load,
       max(last_pickup) OVER vendor AS last_pickup,
       if(missed > 0, silences.last_pickup, NULL) AS silent_from, if(missed > 0, next_pickup, NULL) AS silent_until,
       missed AS missed_trips,
       CASE WHEN bool_or(missed > 20 AND next_pickup IS NULL) OVER vendor THEN 'stale'
            WHEN missed > 20 THEN 'interrupted' ELSE 'fresh' END AS status
FROM silences
WINDOW vendor AS (PARTITION BY vendor_id)
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY missed DESC, hour DESC) = 1
