-- Per processor display name: count, total, mean amount and distinct merchants.
SELECT p.display_name AS processor,
    CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(t.amount) AS BIGINT) AS total_amount,
    avg(t.amount) AS avg_amount,
    CAST(count(DISTINCT t.merchant_id) AS BIGINT) AS merchant_count
FROM t JOIN proc p ON t.processor_id = p.pid
GROUP BY p.display_name
ORDER BY transaction_count DESC
