-- Each business's transactions across its accounts, by merchant code.
SELECT m.merchant_code, CAST(count(DISTINCT t.merchant_id) AS BIGINT) AS account_count,
    CAST(count(DISTINCT t.processor_id) AS BIGINT) AS processor_count,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(t.amount) AS BIGINT) AS total_amount
FROM t JOIN merch m ON m.mid = t.merchant_id
WHERE m.merchant_code IS NOT NULL
GROUP BY m.merchant_code
