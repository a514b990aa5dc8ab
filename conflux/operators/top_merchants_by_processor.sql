-- The ten busiest merchant accounts of each processor.
SELECT processor_id, CAST(rank AS INTEGER) AS rank, merchant_id, transaction_count, total_amount
FROM (
    SELECT processor_id, merchant_id, transaction_count, total_amount,
        row_number() OVER (PARTITION BY processor_id ORDER BY transaction_count DESC, merchant_id) AS rank
    FROM (
        SELECT processor_id, merchant_id, CAST(count(*) AS BIGINT) AS transaction_count,
            CAST(sum(amount) AS BIGINT) AS total_amount
        FROM t WHERE merchant_id IS NOT NULL GROUP BY processor_id, merchant_id
    )
)
WHERE rank <= 10
