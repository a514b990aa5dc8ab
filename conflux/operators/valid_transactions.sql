-- The accepted rows without their ids.
SELECT * EXCLUDE (payment_rows) FROM (
    SELECT f.*, count(*) OVER (PARTITION BY f.processor_id, f.transaction_id) AS payment_rows
    FROM (SELECT DISTINCT processor_id, merchant_id, amount, created_at,
        CASE WHEN length(transaction_id) > 255 AND trim(substr(transaction_id, 256), ' ') = '' THEN left(transaction_id, 255) ELSE transaction_id END AS transaction_id,
        CASE WHEN length(merchant_reference_number) > 255 AND trim(substr(merchant_reference_number, 256), ' ') = '' THEN left(merchant_reference_number, 255) ELSE merchant_reference_number END AS merchant_reference_number,
        CASE WHEN length(status) > 50 AND trim(substr(status, 51), ' ') = '' THEN left(status, 50) ELSE status END AS status,
        CASE WHEN length(currency) > 3 AND trim(substr(currency, 4), ' ') = '' THEN left(currency, 3) ELSE currency END AS currency,
        CASE WHEN length(payment_method_type) > 50 AND trim(substr(payment_method_type, 51), ' ') = '' THEN left(payment_method_type, 50) ELSE payment_method_type END AS payment_method_type,
        CASE WHEN length(network) > 50 AND trim(substr(network, 51), ' ') = '' THEN left(network, 50) ELSE network END AS network,
        CASE WHEN length(customer_country) > 2 AND trim(substr(customer_country, 3), ' ') = '' THEN left(customer_country, 2) ELSE customer_country END AS customer_country
        FROM t) f
    JOIN proc ON proc.pid = f.processor_id
    LEFT JOIN (
        {{latest_status_per_transaction}}
    ) l ON l.processor = proc.name AND l.transaction_id = f.transaction_id
    WHERE f.merchant_id IS NOT NULL AND f.status IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND created_at IS NOT NULL
        AND coalesce(length(f.transaction_id), 0) <= 255 AND coalesce(length(merchant_reference_number), 0) <= 255 AND coalesce(length(f.status), 0) <= 50 AND coalesce(length(currency), 0) <= 3 AND coalesce(length(payment_method_type), 0) <= 50 AND coalesce(length(network), 0) <= 50 AND coalesce(length(customer_country), 0) <= 2
        AND (l.processor IS NULL OR f.status IS NOT DISTINCT FROM l.status)
)
WHERE payment_rows = 1
