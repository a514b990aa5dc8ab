-- Count and amount per processor and currency code as delivered.
SELECT processor_id, currency, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS BIGINT) AS total_amount
FROM t GROUP BY processor_id, currency
