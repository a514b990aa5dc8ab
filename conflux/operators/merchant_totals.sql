-- Per merchant account: count, total and mean amount, first and last transaction time.
SELECT processor_id, merchant_id, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS BIGINT) AS total_amount, avg(amount) AS avg_amount,
    min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM t GROUP BY processor_id, merchant_id
