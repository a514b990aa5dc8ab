-- Per processor display name: number of transactions and summed amount.
SELECT p.display_name, CAST(count(*) AS BIGINT) AS count, CAST(sum(t.amount) AS BIGINT) AS total
FROM t JOIN proc p ON t.processor_id = p.pid
GROUP BY p.display_name
