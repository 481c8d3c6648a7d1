WITH judged AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month, vendorid AS vendor_id,
           total_amount::VARCHAR::DECIMAL(18, 2) AS amount,
           count(*) OVER (PARTITION BY pickup_month, vendorid) AS vendor_rows,
           {broken_rules} AS reasons
    FROM raw
)
SELECT pickup_month, vendor_id, rule, count(*) AS broken_rows, count(*) / any_value(vendor_rows) AS broken_share,
       count(*) FILTER (reasons = rule) AS regained_rows,
       coalesce(sum(amount) FILTER (reasons = rule), 0)::DECIMAL(18, 2) AS regained_amount
FROM (SELECT *, unnest(string_split(reasons, ',')) AS rule FROM judged WHERE reasons <> '')
GROUP BY pickup_month, vendor_id, rule
