WITH versions AS (
    SELECT added, count(*) AS versions
    FROM (
        SELECT *, unnest(range(5)) AS added
        FROM (
            SELECT DISTINCT {trip_columns} FROM raw WHERE {has_key} QUALIFY count(*) OVER (PARTITION BY {raw_key}) > 1
        )
    )
    GROUP BY added, {raw_key}, if(added >= 1, pulocationid, NULL), if(added >= 2, dolocationid, NULL),
             if(added >= 3, trip_distance, NULL), if(added >= 4, total_amount, NULL)
    UNION ALL SELECT unnest(range(5)), 1
)
SELECT array_to_string([
           'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime',
           'pulocationid', 'dolocationid', 'trip_distance', 'total_amount'
       ][:3 + added], ',') AS key_columns,
       count(*) FILTER (versions > 1) AS ambiguous_keys, sum(versions - 1)::BIGINT AS surplus_versions
FROM versions
GROUP BY added
