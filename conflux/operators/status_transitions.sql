-- standalone
WITH conformed AS (
    SELECT processor, transaction_id, delivery_id,
        CASE processor || ':' || status
            WHEN 'stripe:succeeded' THEN 'completed' WHEN 'stripe:pending' THEN 'processing'
            WHEN 'adyen:Authorised' THEN 'completed' WHEN 'adyen:Pending' THEN 'processing' WHEN 'adyen:Refused' THEN 'failed'
            WHEN 'rapyd:success' THEN 'completed'
            WHEN 'checkout:Captured' THEN 'completed' WHEN 'checkout:Pending' THEN 'processing' WHEN 'checkout:Declined' THEN 'failed'
            ELSE CASE processor WHEN 'checkout' THEN lower(status) ELSE status END END AS status,
        row_number() OVER (PARTITION BY processor, transaction_id ORDER BY delivery_id) AS nth
    FROM deliveries
)
SELECT b.processor, a.status AS from_status, b.status AS to_status,
    count(*) AS transition_count, count(DISTINCT b.transaction_id) AS transaction_count
FROM conformed a
JOIN conformed b ON a.processor = b.processor AND a.transaction_id = b.transaction_id AND b.nth = a.nth + 1
WHERE a.status IS DISTINCT FROM b.status
GROUP BY ALL
