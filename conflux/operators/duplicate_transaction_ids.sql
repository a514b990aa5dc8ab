-- Repeated transaction ids per feed: extra copies, exact re-deliveries, status changes.
SELECT processor, CAST(count(*) AS BIGINT) AS transaction_ids,
    CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_ids,
    CAST(sum(copies - 1) AS BIGINT) AS extra_rows,
    CAST(sum(copies - distinct_rows) AS BIGINT) AS exact_redeliveries,
    CAST(count(*) FILTER (WHERE statuses > 1) AS BIGINT) AS status_changed_ids
FROM (
    SELECT 'stripe' AS processor, id AS tid, count(*) AS copies,
        count(DISTINCT {'r': s}) AS distinct_rows, count(DISTINCT {'s': status}) AS statuses
    FROM stripe_transactions s GROUP BY id
    UNION ALL
    SELECT 'adyen', psp_reference, count(*), count(DISTINCT {'r': a}), count(DISTINCT {'s': result_code})
    FROM adyen_transactions a GROUP BY psp_reference
    UNION ALL
    SELECT 'rapyd', transaction_id, count(*), count(DISTINCT {'r': r}), count(DISTINCT {'s': status})
    FROM rapyd_transactions r GROUP BY transaction_id
    UNION ALL
    SELECT 'checkout', payment_id, count(*), count(DISTINCT {'r': c}), count(DISTINCT {'s': status})
    FROM checkout_transactions c GROUP BY payment_id
)
GROUP BY processor
