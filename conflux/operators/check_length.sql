-- Values over their declared length: trimmable (excess only spaces) or rejected.
SELECT table_name, column_name, CAST(max_length AS INTEGER) AS max_length,
    CAST(sum(CASE WHEN length(v) > max_length AND regexp_full_match(substr(v, max_length + 1), ' +') THEN 1 ELSE 0 END) AS BIGINT) AS trimmed,
    CAST(sum(CASE WHEN length(v) > max_length AND NOT regexp_full_match(substr(v, max_length + 1), ' +') THEN 1 ELSE 0 END) AS BIGINT) AS rejected
FROM (
    SELECT 'stripe_transactions' AS table_name, 'id' AS column_name, 255 AS max_length, id AS v FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'currency', 3, currency FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'status', 50, status FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'payment_method_type', 50, payment_method_type FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'payment_method_brand', 50, payment_method_brand FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'payment_method_last4', 4, payment_method_last4 FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'customer_email', 255, customer_email FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'customer_country', 2, customer_country FROM stripe_transactions
    UNION ALL SELECT 'stripe_transactions', 'merchant_id', 255, merchant_id FROM stripe_transactions
    UNION ALL SELECT 'adyen_transactions', 'psp_reference', 255, psp_reference FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'merchant_reference', 255, merchant_reference FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'amount_currency', 3, amount_currency FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'result_code', 50, result_code FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'payment_method', 50, payment_method FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'card_brand', 50, card_brand FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'card_last4', 4, card_last4 FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'shopper_email', 255, shopper_email FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'shopper_country', 2, shopper_country FROM adyen_transactions
    UNION ALL SELECT 'adyen_transactions', 'merchant_account', 255, merchant_account FROM adyen_transactions
    UNION ALL SELECT 'rapyd_transactions', 'transaction_id', 255, transaction_id FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'order_id', 255, order_id FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'currency', 3, currency FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'status', 50, status FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'payment_method_type', 50, payment_method_type FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'card_brand', 50, card_brand FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'card_last4', 4, card_last4 FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'customer_email', 255, customer_email FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'customer_country', 2, customer_country FROM rapyd_transactions
    UNION ALL SELECT 'rapyd_transactions', 'merchant_id', 255, merchant_id FROM rapyd_transactions
    UNION ALL SELECT 'checkout_transactions', 'payment_id', 255, payment_id FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'reference', 255, reference FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'currency', 3, currency FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'status', 50, status FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'source_type', 50, source_type FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'card_scheme', 50, card_scheme FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'card_last4', 4, card_last4 FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'customer_email', 255, customer_email FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'billing_country', 2, billing_country FROM checkout_transactions
    UNION ALL SELECT 'checkout_transactions', 'merchant_id', 255, merchant_id FROM checkout_transactions
    UNION ALL SELECT 'processors', 'name', 100, name FROM processors
    UNION ALL SELECT 'processors', 'display_name', 100, display_name FROM processors
    UNION ALL SELECT 'processors', 'environment', 20, environment FROM processors
    UNION ALL SELECT 'merchants', 'external_merchant_id', 255, external_merchant_id FROM merchants
    UNION ALL SELECT 'merchants', 'merchant_code', 100, merchant_code FROM merchants
    UNION ALL SELECT 'merchants', 'legal_name', 255, legal_name FROM merchants
    UNION ALL SELECT 'merchants', 'display_name', 255, display_name FROM merchants
    UNION ALL SELECT 'merchants', 'country', 2, country FROM merchants
    UNION ALL SELECT 'merchants', 'status', 50, status FROM merchants
)
GROUP BY table_name, column_name, max_length
HAVING sum(CASE WHEN length(v) > max_length THEN 1 ELSE 0 END) > 0
