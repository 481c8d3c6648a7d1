SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       count(*) AS raw_rows, count(*) FILTER (NOT kept) AS rejected_rows, count(*) FILTER (kept) AS staging_rows,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS raw_amount,
       coalesce(sum(amount) FILTER (NOT kept), 0)::DECIMAL(18, 2) AS rejected_amount,
       coalesce(sum(amount) FILTER (kept), 0)::DECIMAL(18, 2) AS staging_amount,
       count(*) FILTER (kept) AS view_trips
FROM (SELECT *, {is_valid} AS kept, total_amount::VARCHAR::DECIMAL(18, 2) AS amount FROM raw)
GROUP BY ALL
