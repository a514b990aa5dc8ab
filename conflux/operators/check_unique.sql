-- Repeated processor names and merchant codes (exact comparison, NULLs never conflict).
SELECT 'processors' AS table_name, 'name' AS column_name, name AS value, CAST(count(*) AS BIGINT) AS row_count, 'unique' AS rule
FROM processors WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'merchants', 'merchant_code', merchant_code, count(*), 'unique'
FROM merchants WHERE merchant_code IS NOT NULL GROUP BY merchant_code HAVING count(*) > 1
