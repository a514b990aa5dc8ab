-- Violations per (rule, table): NULLs summed for not_null, rows of each other check.
SELECT rule, table_name, CAST(sum(violations) AS BIGINT) AS violations
FROM ({{check_not_null}}) GROUP BY rule, table_name
UNION ALL SELECT rule, table_name, count(*) FROM ({{check_primary_key}}) GROUP BY rule, table_name
UNION ALL SELECT rule, table_name, count(*) FROM ({{check_unique}}) GROUP BY rule, table_name
UNION ALL SELECT rule, table_name, count(*) FROM ({{check_natural_key}}) GROUP BY rule, table_name
UNION ALL SELECT rule, table_name, count(*) FROM ({{check_foreign_key}}) GROUP BY rule, table_name
