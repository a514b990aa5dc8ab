SELECT processor, CAST(date_trunc('month', created_at) AS DATE) AS month,
    count(*) FILTER (NOT stored) AS feed_rows, count(*) FILTER (stored) AS fact_rows,
    CAST(sum(amount) FILTER (NOT stored) AS BIGINT) AS feed_amount, CAST(sum(amount) FILTER (stored) AS BIGINT) AS fact_amount
FROM (
    SELECT 'stripe' AS processor, created_at, amount, FALSE AS stored FROM stripe_transactions
    UNION ALL SELECT 'adyen', creation_date, amount_value, FALSE FROM adyen_transactions
    UNION ALL SELECT 'rapyd', created_at, amount, FALSE FROM rapyd_transactions
    UNION ALL SELECT 'checkout', processed_on, amount, FALSE FROM checkout_transactions
    UNION ALL SELECT proc.name, t.created_at, t.amount, TRUE FROM t JOIN proc ON proc.pid = t.processor_id
)
GROUP BY ALL
