WITH loaded AS (
    SELECT {trip_columns} FROM raw
    UNION ALL SELECT {trip_columns} FROM legacy_rows ANTI JOIN raw USING ({raw_key})
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       count(*) FILTER (NOT is_old) AS raw_live, count(*) FILTER (is_old) AS raw_archived,
       count(*) FILTER (is_staged AND NOT is_old) AS staging_live,
       count(*) FILTER (is_staged AND is_old) AS staging_archived,
       count(*) FILTER (is_staged) AS view_trips, coalesce(sum(total_amount) FILTER (is_staged), 0) AS view_revenue
FROM (SELECT *, coalesce(tpep_pickup_datetime < '2024-03-15', false) AS is_old, {is_valid} AS is_staged FROM loaded)
GROUP BY ALL
