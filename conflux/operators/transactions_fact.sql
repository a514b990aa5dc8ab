-- Reference definition of the transactions fact (without its random id), written for DuckDB
-- over the six raw tables. Used to test the Spark staging and the reports built on it.
-- Defines: proc (processors, lower-case id), merch (merchant dimension, lower-case UUIDs)
-- and t (the fact).
proc AS (
    SELECT lower(id) AS pid, name, display_name, is_active FROM processors
),
merch AS (
    SELECT lower(id) AS mid, lower(processor_id) AS mpid, external_merchant_id, merchant_code, status
    FROM merchants
),
stripe_meta AS (
    SELECT s.*,
        CASE WHEN json_type(TRY_CAST(s.metadata AS JSON)) = 'OBJECT' THEN
            list_filter(
                list_zip(json_keys(s.metadata::JSON), json_extract(s.metadata::JSON, '$.*')),
                lambda kv: kv[1] = 'order_id')
        END AS order_ids
    FROM stripe_transactions s
),
t_stripe AS (
    SELECT p.pid AS processor_id, m.mid AS merchant_id, s.id AS transaction_id,
        CASE WHEN len(s.order_ids) > 0 THEN json_extract_string(s.order_ids[-1][2], '$') END
            AS merchant_reference_number,
        CASE s.status WHEN 'succeeded' THEN 'completed' WHEN 'pending' THEN 'processing'
            WHEN 'failed' THEN 'failed' ELSE s.status END AS status,
        CAST(s.amount AS BIGINT) AS amount, s.currency AS raw_currency,
        s.payment_method_type, s.payment_method_brand AS network, s.customer_country, s.created_at
    FROM stripe_meta s
    JOIN (SELECT pid FROM proc WHERE name = 'stripe') p ON TRUE
    LEFT JOIN merch m ON m.mpid = p.pid AND m.external_merchant_id = s.merchant_id
),
t_adyen AS (
    SELECT p.pid, m.mid, a.psp_reference, a.merchant_reference,
        CASE a.result_code WHEN 'Authorised' THEN 'completed' WHEN 'Pending' THEN 'processing'
            WHEN 'Refused' THEN 'failed' ELSE a.result_code END,
        CAST(a.amount_value AS BIGINT), a.amount_currency,
        a.payment_method, a.card_brand, a.shopper_country, a.creation_date
    FROM adyen_transactions a
    JOIN (SELECT pid FROM proc WHERE name = 'adyen') p ON TRUE
    LEFT JOIN merch m ON m.mpid = p.pid AND m.external_merchant_id = a.merchant_account
),
t_rapyd AS (
    SELECT p.pid, m.mid, r.transaction_id, r.order_id,
        CASE r.status WHEN 'success' THEN 'completed' WHEN 'processing' THEN 'processing'
            WHEN 'failed' THEN 'failed' ELSE r.status END,
        CAST(r.amount AS BIGINT), r.currency,
        r.payment_method_type, r.card_brand, r.customer_country, r.created_at
    FROM rapyd_transactions r
    JOIN (SELECT pid FROM proc WHERE name = 'rapyd') p ON TRUE
    LEFT JOIN merch m ON m.mpid = p.pid AND m.external_merchant_id = r.merchant_id
),
t_checkout AS (
    SELECT p.pid, m.mid, c.payment_id, c.reference,
        CASE c.status WHEN 'Captured' THEN 'completed' WHEN 'Pending' THEN 'processing'
            WHEN 'Declined' THEN 'failed' ELSE lower(c.status) END,
        CAST(c.amount AS BIGINT), c.currency,
        c.source_type, c.card_scheme, c.billing_country, c.processed_on
    FROM checkout_transactions c
    JOIN (SELECT pid FROM proc WHERE name = 'checkout') p ON TRUE
    LEFT JOIN merch m ON m.mpid = p.pid AND m.external_merchant_id = c.merchant_id
),
t_all AS (
    SELECT * FROM t_stripe
    UNION ALL SELECT * FROM t_adyen
    UNION ALL SELECT * FROM t_rapyd
    UNION ALL SELECT * FROM t_checkout
),
t AS (
    SELECT processor_id, merchant_id, transaction_id, merchant_reference_number,
        'payment' AS transaction_type, status, amount,
        CASE WHEN length(raw_currency) > 3
            THEN left(raw_currency, 3) || replace(substr(raw_currency, 4), ' ', '')
            ELSE raw_currency END AS currency,
        payment_method_type, network, customer_country, created_at,
        CAST(year(created_at) AS INTEGER) AS year,
        CAST(month(created_at) AS INTEGER) AS month,
        CAST(day(created_at) AS INTEGER) AS day
    FROM t_all
)
