-- Count and amount per processor, payment method and network as delivered.
SELECT processor_id, payment_method_type, network,
    CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM t GROUP BY processor_id, payment_method_type, network
