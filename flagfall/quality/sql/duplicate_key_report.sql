SELECT vendorid AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS row_count,
       count(DISTINCT ({trip_columns})) AS versions, count(DISTINCT _etl_extract_dt) AS loads,
       min(_etl_extract_dt) AS first_load, max(_etl_extract_dt) AS last_load, versions > 1 AS is_conflict
FROM raw
WHERE {has_key}
GROUP BY {raw_key}
HAVING count(*) > 1
