-- Per merchant code: accounts and the sorted names of their processors.
SELECT m.merchant_code, CAST(count(*) AS BIGINT) AS account_count,
    coalesce(list_sort(list_distinct(list(p.name) FILTER (WHERE p.name IS NOT NULL))), []) AS processors,
    CAST(len(coalesce(list_distinct(list(p.name) FILTER (WHERE p.name IS NOT NULL)), [])) AS INTEGER) AS processor_count
FROM merch m LEFT JOIN proc p ON p.pid = m.mpid
WHERE m.merchant_code IS NOT NULL
GROUP BY m.merchant_code
