-- NULL counts of the 17 required columns of the three marts; columns without NULLs omitted.
SELECT * FROM (
    SELECT 'processors' AS table_name, 'name' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM processors
    UNION ALL SELECT 'processors', 'display_name', 'not_null', count(*) FILTER (WHERE display_name IS NULL) FROM processors
    UNION ALL SELECT 'processors', 'environment', 'not_null', count(*) FILTER (WHERE environment IS NULL) FROM processors
    UNION ALL SELECT 'merchants', 'processor_id', 'not_null', count(*) FILTER (WHERE processor_id IS NULL) FROM merchants
    UNION ALL SELECT 'merchants', 'external_merchant_id', 'not_null', count(*) FILTER (WHERE external_merchant_id IS NULL) FROM merchants
    UNION ALL SELECT 'merchants', 'legal_name', 'not_null', count(*) FILTER (WHERE legal_name IS NULL) FROM merchants
    UNION ALL SELECT 'merchants', 'display_name', 'not_null', count(*) FILTER (WHERE display_name IS NULL) FROM merchants
    UNION ALL SELECT 'merchants', 'country', 'not_null', count(*) FILTER (WHERE country IS NULL) FROM merchants
    UNION ALL SELECT 'merchants', 'status', 'not_null', count(*) FILTER (WHERE status IS NULL) FROM merchants
    UNION ALL SELECT 'transactions', 'processor_id', 'not_null', count(*) FILTER (WHERE processor_id IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'merchant_id', 'not_null', count(*) FILTER (WHERE merchant_id IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'transaction_id', 'not_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'transaction_type', 'not_null', count(*) FILTER (WHERE transaction_type IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'status', 'not_null', count(*) FILTER (WHERE status IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'amount', 'not_null', count(*) FILTER (WHERE amount IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'currency', 'not_null', count(*) FILTER (WHERE currency IS NULL) FROM t
    UNION ALL SELECT 'transactions', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM t
) WHERE violations > 0
