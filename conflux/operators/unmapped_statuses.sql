-- Raw status words outside each processor's three mapped words.
SELECT processor, raw_status,
    CASE WHEN processor = 'checkout' THEN lower(raw_status) ELSE raw_status END AS staged_status,
    CAST(count(*) AS BIGINT) AS row_count
FROM (
    SELECT 'stripe' AS processor, status AS raw_status FROM stripe_transactions
    WHERE status IS NULL OR status NOT IN ('succeeded', 'pending', 'failed')
    UNION ALL SELECT 'adyen', result_code FROM adyen_transactions
    WHERE result_code IS NULL OR result_code NOT IN ('Authorised', 'Pending', 'Refused')
    UNION ALL SELECT 'rapyd', status FROM rapyd_transactions
    WHERE status IS NULL OR status NOT IN ('success', 'processing', 'failed')
    UNION ALL SELECT 'checkout', status FROM checkout_transactions
    WHERE status IS NULL OR status NOT IN ('Captured', 'Pending', 'Declined')
)
GROUP BY processor, raw_status
