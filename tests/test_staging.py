"""Staging rules on small hand-made feeds, and the staged feeds against the DuckDB
definition of the fact."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conflux import jobs, schemas
from conflux.operators import marts, reports
from conflux.operators.conform import stage
from conflux.providers import ADYEN, CHECKOUT, STRIPE
from conflux.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck

P_STRIPE = "1D4A264E-D8A2-4D96-A52F-FFFF00000000"
P_CHECKOUT = "9b8c6287-98f5-43c7-9099-ffff00000003"
TS = dt.datetime(2024, 5, 1, 12, 0, 0)


def parquet(spark, folder, name, rows, schema):
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Feed rows and registries below are made up for the tests.
def stripe_row(tid, key, status="succeeded", amount=100, metadata='{"order_id": "o1"}', created=TS, currency="usd"):
    return (tid, amount, currency, status, "card", "visa", "4242", "a@example.com", "US", key, created, metadata)


def checkout_row(tid, key, status):
    return (tid, "ref", 100, "EUR", status, "card", "visa", "0007", "a@example.com", "DE", key, TS, None)


@pytest.fixture
def registries(spark, scratch):
    processors = parquet(
        spark, scratch, "processors",
        [
            (P_STRIPE, "stripe", "Stripe", "production", True),
            (P_CHECKOUT, "checkout", "Checkout.com", "production", None),
            ("b869b18c-535c-42b6-8a3b-ffff00000005", "checkout_eu", "Checkout.com", "production", False),
        ],
        schemas.RAW_SCHEMAS["processors"],
    )
    merchants = parquet(
        spark, scratch, "merchants",
        [
            ("AAAAAAAA-0000-0000-0000-000000000001", P_STRIPE.lower(), "acct_1", "MC1", "One", "One", "US", "active"),
            ("aaaaaaaa-0000-0000-0000-000000000002", P_STRIPE, "acct_dup", "MC2", "Two", "Two", "US", "suspended"),
            ("aaaaaaaa-0000-0000-0000-000000000003", P_STRIPE, "acct_dup", "MC2", "Two", "Two", "US", "active"),
            ("aaaaaaaa-0000-0000-0000-000000000004", P_CHECKOUT, "acct_other", "MC3", "Three", "Three", "DE", "active"),
            ("aaaaaaaa-0000-0000-0000-000000000005", None, "acct_1", "MC4", "Four", "Four", "DE", "active"),
        ],
        schemas.RAW_SCHEMAS["merchants"],
    )
    return processors, merchants


def test_merchant_resolution_rules(spark, scratch, registries):
    processors, merchants = registries
    feed = parquet(
        spark, scratch, "stripe_transactions",
        [
            stripe_row("t1", "acct_1"),
            stripe_row("t2", "acct_dup"),
            stripe_row("t3", "acct_other"),
            stripe_row("t4", None),
            stripe_row("t5", "nobody"),
            stripe_row("t5", "nobody"),
        ],
        schemas.RAW_SCHEMAS["stripe_transactions"],
    )
    rows = stage(feed, processors, merchants, STRIPE).select("transaction_id", "merchant_id", "processor_id").collect()
    got = sorted((r.transaction_id, r.merchant_id) for r in rows)
    assert got == [
        ("t1", "aaaaaaaa-0000-0000-0000-000000000001"),
        ("t2", "aaaaaaaa-0000-0000-0000-000000000002"),
        ("t2", "aaaaaaaa-0000-0000-0000-000000000003"),
        ("t3", None),
        ("t4", None),
        ("t5", None),
        ("t5", None),
    ]
    assert {r.processor_id for r in rows} == {P_STRIPE.lower()}


def test_missing_processor_drops_feed_and_duplicate_name_fails(spark, scratch, registries):
    processors, merchants = registries
    feed = parquet(spark, scratch, "adyen_transactions", [
        ("psp1", "ref", 10, "EUR", "Authorised", "card", "mc", "1234", "x@example.com", "NL", "acct_1", TS, "{}"),
    ], schemas.RAW_SCHEMAS["adyen_transactions"])
    assert stage(feed, processors, merchants, ADYEN).count() == 0

    doubled = parquet(spark, scratch, "processors_doubled", [
        (P_STRIPE, "stripe", "Stripe", "production", True),
        ("11111111-2222-3333-4444-555555555555", "stripe", "Stripe 2", "production", True),
    ], schemas.RAW_SCHEMAS["processors"])
    stripe = parquet(spark, scratch, "stripe_one", [stripe_row("t1", "acct_1")], schemas.RAW_SCHEMAS["stripe_transactions"])
    with pytest.raises(Exception, match="(?i)more than one row"):
        stage(stripe, doubled, merchants, STRIPE).collect()


def test_status_mapping_is_exact_and_checkout_lowercases(spark, scratch, registries):
    processors, merchants = registries
    checkout = parquet(
        spark, scratch, "checkout_transactions",
        [checkout_row("c1", "acct_other", s) for s in ["Captured", "CAPTURED", "Pending", "Declined", "Card Verified", None]],
        schemas.RAW_SCHEMAS["checkout_transactions"],
    )
    got = {r.transaction_id + str(i): r.status for i, r in enumerate(stage(checkout, processors, merchants, CHECKOUT).collect())}
    assert sorted(got.values(), key=str) == sorted(
        ["completed", "captured", "processing", "failed", "card verified", None], key=str
    )
    stripe = parquet(spark, scratch, "stripe_status", [stripe_row("t", "acct_1", s) for s in ["CAPTURED", "Succeeded", "succeeded"]],
                     schemas.RAW_SCHEMAS["stripe_transactions"])
    assert sorted(r.status for r in stage(stripe, processors, merchants, STRIPE).collect()) == ["CAPTURED", "Succeeded", "completed"]


def test_order_reference_and_currency_and_nulls(spark, scratch, registries):
    processors, merchants = registries
    metas = [
        '{"order_id": "a"}', '{"product": "x"}', '{"order_id": null}', '{"order_id": 42}',
        '{"order_id": "first", "order_id": "last"}', "[]", None,
    ]
    rows = [stripe_row(f"t{i}", "acct_1", metadata=m, currency="EUR  ") for i, m in enumerate(metas)]
    rows.append(stripe_row("tn", "acct_1", status=None, amount=None, created=None, currency=None))
    feed = parquet(spark, scratch, "stripe_meta", rows, schemas.RAW_SCHEMAS["stripe_transactions"])
    out = {r.transaction_id: r for r in stage(feed, processors, merchants, STRIPE).collect()}
    assert [out[f"t{i}"].merchant_reference_number for i in range(len(metas))] == ["a", None, None, "42", "last", None, None]
    assert out["t0"].currency == "EUR"
    assert out["tn"].status is None and out["tn"].amount is None and out["tn"].created_at is None


def test_year_end_date_parts_ignore_session_zone(spark, scratch, registries):
    processors, merchants = registries
    feed = parquet(spark, scratch, "stripe_ye", [stripe_row("t", "acct_1", created=dt.datetime(2024, 12, 31, 23, 59, 59))],
                   schemas.RAW_SCHEMAS["stripe_transactions"])
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = marts.build_transactions([stage(feed, processors, merchants, STRIPE)]).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.year, row.month, row.day) == (2024, 12, 31)


def test_shared_display_name_merges_in_reports(spark, scratch, registries):
    processors, merchants = registries
    fact = spark.createDataFrame(
        [(P_CHECKOUT, None, 5, TS), ("b869b18c-535c-42b6-8a3b-ffff00000005", None, 7, TS)],
        "processor_id string, merchant_id string, amount bigint, created_at timestamp_ntz",
    )
    rows = reports.processor_totals(marts.volumes_of_fact(fact), processors).collect()
    assert [(r.display_name, r["count"], r.total) for r in rows] == [("Checkout.com", 2, 12)]


@pytest.mark.parametrize("job,processor", [
    ("stage_stripe", "stripe"), ("stage_adyen", "adyen"), ("stage_rapyd", "rapyd"), ("stage_checkout", "checkout"),
])
def test_staged_feed_matches_reference_fact(spark, odd_dir, job, processor):
    staged = getattr(jobs, job)(spark, odd_dir)
    assert [(f.name, f.dataType) for f in staged.schema] == [(f.name, f.dataType) for f in schemas.STAGED_TRANSACTIONS]
    cols = [c for c in schemas.STAGED_TRANSACTIONS.fieldNames() if c != "id"]
    got = staged.select(*cols).collect()
    padded = ", ".join(c if c in {
        "processor_id", "merchant_id", "transaction_id", "merchant_reference_number", "transaction_type", "status",
        "amount", "currency", "payment_method_type", "network", "customer_country", "created_at"} else "NULL" for c in cols)
    sql = reference_sql("processor_totals").replace(
        "SELECT * FROM __result", f"SELECT {padded} FROM t WHERE processor_id = (SELECT pid FROM proc WHERE name = '{processor}')"
    )
    assert_same_rows(got, duck(odd_dir).execute(sql).fetchall())
    assert staged.where(F.col("id").isNull()).count() == 0


def test_custom_provider_resolves_only_its_own_accounts(spark, small_dir):
    staged = jobs.stage_custom_provider(spark, small_dir)
    con = duck(small_dir)
    novapay = con.execute("SELECT lower(id) FROM processors WHERE name = 'novapay'").fetchall()[0][0]
    own = {r[0] for r in con.execute(f"SELECT lower(id) FROM merchants WHERE lower(processor_id) = '{novapay}'").fetchall()}
    rows = staged.select("processor_id", "merchant_id").collect()
    assert len(rows) >= con.execute("SELECT count(*) FROM rapyd_transactions").fetchall()[0][0]
    assert {r.processor_id for r in rows} == {novapay}
    assert {r.merchant_id for r in rows if r.merchant_id} <= own


def test_inactive_processor_and_suspended_merchant_rows_are_kept(spark, scratch, registries):
    processors, merchants = registries
    # checkout has is_active NULL and checkout_eu is inactive in the made-up registry;
    # acct_dup includes a suspended account.
    checkout = parquet(spark, scratch, "checkout_kept", [checkout_row("c1", "acct_other", "Captured")],
                       schemas.RAW_SCHEMAS["checkout_transactions"])
    assert stage(checkout, processors, merchants, CHECKOUT).count() == 1
    stripe = parquet(spark, scratch, "stripe_kept", [stripe_row("t1", "acct_dup")], schemas.RAW_SCHEMAS["stripe_transactions"])
    ids = {r.merchant_id for r in stage(stripe, processors, merchants, STRIPE).collect()}
    assert "aaaaaaaa-0000-0000-0000-000000000002" in ids


def test_staged_view_draws_new_ids_on_every_read(spark, small_dir):
    view = jobs.stage_checkout(spark, small_dir)
    first = {r.id for r in view.select("id").collect()}
    second = {r.id for r in spark.table("stg_checkout_transactions").select("id").collect()}
    assert len(first) == view.count() and first.isdisjoint(second)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_custom_provider_matches_an_independent_query(spark, request, folder):
    path = request.getfixturevalue(folder)
    sql = """
        SELECT p.pid, m.mid, r.transaction_id, r.order_id, 'payment',
            CASE r.status WHEN 'success' THEN 'completed' WHEN 'processing' THEN 'processing'
                WHEN 'failed' THEN 'failed' ELSE r.status END,
            CAST(r.amount AS BIGINT),
            CASE WHEN length(r.currency) > 3 THEN left(r.currency, 3) || replace(substr(r.currency, 4), ' ', '')
                ELSE r.currency END,
            r.payment_method_type, r.card_brand, r.customer_country, r.created_at
        FROM rapyd_transactions r
        JOIN (SELECT lower(id) AS pid FROM processors WHERE name = 'novapay') p ON TRUE
        LEFT JOIN (SELECT lower(id) AS mid, lower(processor_id) AS mpid, external_merchant_id FROM merchants) m
            ON m.mpid = p.pid AND m.external_merchant_id = r.merchant_id
    """
    cols = ["processor_id", "merchant_id", "transaction_id", "merchant_reference_number", "transaction_type",
            "status", "amount", "currency", "payment_method_type", "network", "customer_country", "created_at"]
    got = jobs.stage_custom_provider(spark, path).select(*cols).collect()
    assert_same_rows(got, duck(path).execute(sql).fetchall())


def test_apply_defaults_job_keeps_registry_values(spark, small_dir):
    rows = {r.name: r for r in jobs.apply_defaults(spark, small_dir).collect()}
    con = duck(small_dir)
    raw = {n: (i, a) for i, n, a in con.execute("SELECT lower(id), name, is_active FROM processors").fetchall()}
    assert set(rows) == set(raw)
    for name, row in rows.items():
        assert (row.id, row.is_active) == raw[name]
        assert (row.supports_partial_capture, row.supports_partial_refund, row.supports_recurring) == (False, True, False)
        assert row.configuration is None and row.created_at == row.updated_at
