-- standalone
WITH v AS (
    SELECT 'stripe_transactions' AS table_name, column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM stripe_transactions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'adyen_transactions', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM adyen_transactions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'rapyd_transactions', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM rapyd_transactions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'checkout_transactions', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM checkout_transactions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'processors', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM processors) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL SELECT 'merchants', column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM merchants) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
),
counted AS (SELECT table_name, column_name, v, count(*) AS n FROM v GROUP BY ALL)
SELECT table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count,
    CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count, count(v) AS distinct_count,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count,
    CASE WHEN column_name NOT IN ('amount', 'amount_value', 'created_at', 'creation_date', 'processed_on', 'is_active')
        THEN CAST(min(length(v)) AS INTEGER) END AS min_length,
    CASE WHEN column_name NOT IN ('amount', 'amount_value', 'created_at', 'creation_date', 'processed_on', 'is_active')
        THEN CAST(max(length(v)) AS INTEGER) END AS max_length
FROM counted
GROUP BY table_name, column_name
