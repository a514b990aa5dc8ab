-- Ids missing or repeated in the dimension marts. Fact ids are fresh random UUIDs, so the
-- fact contributes no rows.
SELECT 'processors' AS table_name, lower(id) AS id, CAST(count(*) AS BIGINT) AS row_count, 'primary_key' AS rule
FROM processors GROUP BY lower(id) HAVING lower(id) IS NULL OR count(*) > 1
UNION ALL
SELECT 'merchants', lower(id), count(*), 'primary_key'
FROM merchants GROUP BY lower(id) HAVING lower(id) IS NULL OR count(*) > 1
