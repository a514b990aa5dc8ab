-- Merchant keys matching several accounts of the feed's processor, and the rows they add.
SELECT f.processor, f.merchant_key, CAST(a.account_rows AS BIGINT) AS account_rows,
    CAST(count(*) AS BIGINT) AS feed_rows,
    CAST(count(*) * (a.account_rows - 1) AS BIGINT) AS extra_fact_rows
FROM (
    SELECT 'stripe' AS processor, merchant_id AS merchant_key FROM stripe_transactions
    UNION ALL SELECT 'adyen', merchant_account FROM adyen_transactions
    UNION ALL SELECT 'rapyd', merchant_id FROM rapyd_transactions
    UNION ALL SELECT 'checkout', merchant_id FROM checkout_transactions
) f
JOIN (
    SELECT p.name AS processor, m.external_merchant_id AS merchant_key, count(*) AS account_rows
    FROM merch m JOIN proc p ON m.mpid = p.pid
    WHERE m.external_merchant_id IS NOT NULL
    GROUP BY p.name, m.external_merchant_id
    HAVING count(*) >= 2
) a ON a.processor = f.processor AND a.merchant_key = f.merchant_key
GROUP BY f.processor, f.merchant_key, a.account_rows
