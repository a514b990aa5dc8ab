-- Fact rows whose reference is one of Checkout.com's March 2024 references.
SELECT t.merchant_reference_number, t.processor_id, t.transaction_id, t.status, t.amount, t.created_at
FROM t
WHERE t.merchant_reference_number IN (
    SELECT reference FROM checkout_transactions
    WHERE reference IS NOT NULL
      AND processed_on >= TIMESTAMP '2024-03-01 00:00:00' AND processed_on < TIMESTAMP '2024-04-01 00:00:00'
)
