-- Count and amount per merchant account, calendar month and currency code as delivered.
SELECT processor_id, merchant_id, year, month, currency,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM t GROUP BY processor_id, merchant_id, year, month, currency
