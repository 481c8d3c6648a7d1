WITH built AS (
    FROM staging WHERE _etl_extract_dt < TIMESTAMP '2025-01-15'
), arrivals AS (
    FROM staging WHERE _etl_extract_dt > (SELECT max(_etl_extract_dt) FROM built)
), updated AS (
    SELECT built.* FROM built ANTI JOIN arrivals USING ({trip_key}) UNION ALL FROM arrivals
)
SELECT *, count(*) AS surplus FROM (FROM staging EXCEPT ALL FROM updated) GROUP BY ALL
