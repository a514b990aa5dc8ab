-- Volume of processors flagged inactive or with unknown activity.
SELECT p.name AS processor, p.is_active, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(t.amount) AS BIGINT) AS total_amount
FROM t JOIN proc p ON p.pid = t.processor_id
WHERE p.is_active IS NOT TRUE
GROUP BY p.name, p.is_active
