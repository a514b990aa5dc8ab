-- Count and amount per processor and calendar day.
SELECT processor_id, CAST(created_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS BIGINT) AS total_amount
FROM t GROUP BY processor_id, CAST(created_at AS DATE)
