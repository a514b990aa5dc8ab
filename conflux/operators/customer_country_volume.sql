-- Count, amount and distinct processors per customer country.
SELECT customer_country, CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(amount) AS BIGINT) AS total_amount,
    CAST(count(DISTINCT processor_id) AS BIGINT) AS processor_count
FROM t GROUP BY customer_country
