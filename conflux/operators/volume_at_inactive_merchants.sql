-- Volume booked to merchant accounts whose status is not exactly 'active'.
SELECT t.processor_id, m.status AS merchant_status,
    CAST(count(DISTINCT t.merchant_id) AS BIGINT) AS merchant_count,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(t.amount) AS BIGINT) AS total_amount
FROM t JOIN merch m ON m.mid = t.merchant_id
WHERE m.status IS DISTINCT FROM 'active'
GROUP BY t.processor_id, m.status
