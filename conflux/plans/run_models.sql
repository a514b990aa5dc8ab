-- Rows stored in each mart.
SELECT 'processors' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM processors
UNION ALL SELECT 'merchants', count(*) FROM merchants
UNION ALL SELECT 'transactions', count(*) FROM t
