-- Count, amount and distinct merchants per processor and calendar month.
SELECT processor_id, year, month, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS BIGINT) AS total_amount,
    CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchant_count
FROM t GROUP BY processor_id, year, month
