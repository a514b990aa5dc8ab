-- References to processors or merchants that do not exist (UUIDs compared ignoring case).
SELECT 'merchants' AS table_name, 'processor_id' AS column_name, lower(m.processor_id) AS value,
    CAST(count(*) AS BIGINT) AS row_count, 'foreign_key' AS rule
FROM merchants m
WHERE m.processor_id IS NOT NULL AND lower(m.processor_id) NOT IN (SELECT pid FROM proc WHERE pid IS NOT NULL)
GROUP BY lower(m.processor_id)
UNION ALL
SELECT 'transactions', 'processor_id', t.processor_id, count(*), 'foreign_key'
FROM t WHERE t.processor_id IS NOT NULL AND t.processor_id NOT IN (SELECT pid FROM proc WHERE pid IS NOT NULL)
GROUP BY t.processor_id
UNION ALL
SELECT 'transactions', 'merchant_id', t.merchant_id, count(*), 'foreign_key'
FROM t WHERE t.merchant_id IS NOT NULL AND t.merchant_id NOT IN (SELECT mid FROM merch WHERE mid IS NOT NULL)
GROUP BY t.merchant_id
