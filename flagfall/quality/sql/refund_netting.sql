WITH entries AS (
    SELECT {raw_key}, total_amount < 0 AS is_refund, abs(total_amount::VARCHAR::DECIMAL(18, 2)) AS amount,
           row_number() OVER (PARTITION BY {raw_key}, is_refund, amount) AS turn
    FROM raw
    WHERE {is_valid} OR total_amount < 0
), paired AS (
    SELECT entries.*, partner.turn IS NOT NULL AS is_paired
    FROM entries
    LEFT JOIN (SELECT * REPLACE (NOT is_refund AS is_refund) FROM entries) partner
        USING ({raw_key}, is_refund, amount, turn)
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
       sum(if(is_refund, 0, amount))::DECIMAL(18, 2) AS gross_revenue,
       count(*) FILTER (is_refund AND is_paired) AS refunded_trips,
       sum(if(is_refund AND is_paired, amount, 0))::DECIMAL(18, 2) AS refunded_amount,
       sum(if(is_refund OR is_paired, 0, amount))::DECIMAL(18, 2) AS net_revenue,
       count(*) FILTER (is_refund AND NOT is_paired) AS unmatched_refunds
FROM paired
GROUP BY ALL
