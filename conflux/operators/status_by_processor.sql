-- Count and amount per processor and conformed status.
SELECT processor_id, status, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS BIGINT) AS total_amount
FROM t GROUP BY processor_id, status
