-- Natural keys repeated within one processor.
SELECT 'merchants' AS table_name, lower(processor_id) AS processor_id, external_merchant_id AS natural_key,
    CAST(count(*) AS BIGINT) AS row_count, 'natural_key' AS rule
FROM merchants WHERE processor_id IS NOT NULL AND external_merchant_id IS NOT NULL
GROUP BY lower(processor_id), external_merchant_id HAVING count(*) > 1
UNION ALL
SELECT 'transactions', processor_id, transaction_id, count(*), 'natural_key'
FROM t WHERE processor_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY processor_id, transaction_id HAVING count(*) > 1
