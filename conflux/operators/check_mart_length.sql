SELECT table_name, column_name, CAST(max_length AS INTEGER) AS max_length, CAST(max(length(v)) AS INTEGER) AS longest,
    count(*) FILTER (length(v) > max_length AND trim(substr(v, max_length + 1), ' ') = '') AS trimmed,
    count(*) FILTER (length(v) > max_length AND trim(substr(v, max_length + 1), ' ') <> '') AS rejected
FROM (
    SELECT 'processors' AS table_name, unnest(['name', 'display_name', 'environment']) AS column_name,
        unnest([100, 100, 20]) AS max_length, unnest([name, display_name, environment]) AS v
    FROM processors
    UNION ALL
    SELECT 'merchants', unnest(['external_merchant_id', 'merchant_code', 'legal_name', 'display_name', 'country', 'status']),
        unnest([255, 100, 255, 255, 2, 50]),
        unnest([external_merchant_id, merchant_code, legal_name, display_name, country, status])
    FROM merchants
    UNION ALL
    SELECT 'transactions',
        unnest(['transaction_id', 'merchant_reference_number', 'transaction_type', 'status', 'currency', 'payment_method_type', 'network', 'customer_country']),
        unnest([255, 255, 50, 50, 3, 50, 50, 2]),
        unnest([transaction_id, merchant_reference_number, transaction_type, status, currency, payment_method_type, network, customer_country])
    FROM t
)
GROUP BY ALL
