-- standalone
SELECT processor, transaction_id,
    CASE processor || ':' || status
        WHEN 'stripe:succeeded' THEN 'completed' WHEN 'stripe:pending' THEN 'processing'
        WHEN 'adyen:Authorised' THEN 'completed' WHEN 'adyen:Pending' THEN 'processing' WHEN 'adyen:Refused' THEN 'failed'
        WHEN 'rapyd:success' THEN 'completed'
        WHEN 'checkout:Captured' THEN 'completed' WHEN 'checkout:Pending' THEN 'processing' WHEN 'checkout:Declined' THEN 'failed'
        ELSE CASE processor WHEN 'checkout' THEN lower(status) ELSE status END END AS status,
    exported_at, delivery_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY processor, transaction_id) AS delivery_count,
        row_number() OVER (PARTITION BY processor, transaction_id ORDER BY delivery_id DESC) AS nth
    FROM deliveries
)
WHERE nth = 1
