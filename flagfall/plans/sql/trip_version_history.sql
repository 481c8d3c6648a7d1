WITH states AS (
    SELECT *, [total_amount, fare_amount, tip_amount, trip_distance] AS state
    FROM staging
    WHERE vendor_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {trip_key}, _etl_extract_dt
        ORDER BY total_amount DESC, fare_amount DESC, tip_amount DESC NULLS LAST, trip_distance DESC
    )
), openings AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY {trip_key} ORDER BY _etl_extract_dt)
)
SELECT {trip_key}, (row_number() OVER loads)::INT AS version_no, total_amount, fare_amount, tip_amount, trip_distance,
       _etl_extract_dt AS valid_from, lead(_etl_extract_dt) OVER loads AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW loads AS (PARTITION BY {trip_key} ORDER BY _etl_extract_dt)
