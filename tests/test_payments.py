"""Payments judged for the declared table, marts queried by name, and completed accounts."""

from __future__ import annotations

import re

import pytest

from conflux import jobs, schemas
from conflux.functions import frames
from conflux.operators import acceptance, conform
from conflux.operators.deliveries import latest_status_per_transaction, status_transitions
from conflux.operators.profile import profile
from conflux.plans import models
from conflux.reference_sql import reference_sql
from conflux.sources.tables import read_deliveries, read_raw, scan
from tests.conftest import assert_same_rows, duck

# All rows below are made up for the tests.


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_valid_transactions_match_reference(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    got = jobs.publish_valid_transactions(spark, path, scratch)
    cursor = duck(path).execute(reference_sql("valid_transactions"))
    assert_same_rows(got.select([d[0] for d in cursor.description]).collect(), cursor.fetchall())
    assert got.columns == schemas.STAGED_TRANSACTIONS.fieldNames()
    refused = scan(spark, scratch, "refused_transactions")
    assert refused.where("broken_rule IS NULL").count() == 0
    different = scan(spark, scratch, "transactions").drop("id", "year", "month", "day").distinct().count()
    assert got.count() + refused.count() == different


def test_each_rule_refuses_its_rows(spark):
    good = {"processor_id": "p", "merchant_id": "m", "transaction_id": "t", "status": "completed", "amount": 1, "currency": "EUR", "time": "2024-01-01"}
    cases = [
        ({"transaction_id": "good"}, None), ({"transaction_id": "good"}, None),
        ({"transaction_id": "spaces", "currency": "EUR  "}, None),
        ({"transaction_id": "long", "currency": "EURO"}, "length currency"),
        ({"transaction_id": "account", "merchant_id": None}, "missing merchant_id"),
        ({"transaction_id": "old"}, "outdated status"), ({"transaction_id": "unknown"}, "outdated status"),
        ({"transaction_id": "twice", "amount": 1}, "repeated payment"), ({"transaction_id": "twice", "amount": 2}, "repeated payment"),
        ({"transaction_id": "once", "amount": None}, "missing amount"), ({"transaction_id": "once"}, None),
    ]
    rows = [tuple({**good, **changes, "id": str(i)}.values()) for i, (changes, _) in enumerate(cases)]
    fact = spark.createDataFrame(rows, "processor_id string, merchant_id string, transaction_id string, status string, amount long, currency string, created_at string, id string")
    latest = spark.createDataFrame([("x", "old", "failed"), ("x", "unknown", None), ("x", "good", "completed")], "processor string, transaction_id string, status string")
    processors = spark.createDataFrame([("P", "x")], "id string, name string")
    judged = acceptance.judge_transactions(conform.pad_to_schema(fact, schemas.TRANSACTIONS), processors, latest)
    got = {r.id: r[acceptance.RULE] for r in judged.collect()}
    assert got == {str(i): rule for i, (_, rule) in enumerate(cases) if i != 1}


def test_arrival_order_decides_the_last_status(spark):
    rows = [(3, "stripe", "a", None), (1, "stripe", "a", "pending"), (2, "stripe", "a", "succeeded"), (5, "other", "a", "Odd"), (4, "other", "a", "Odd")]
    table = spark.createDataFrame(rows, "delivery_id long, processor string, transaction_id string, status string")
    deliveries = table.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at")
    last = {(r.processor, r.status, r.delivery_count) for r in latest_status_per_transaction(deliveries).collect()}
    assert last == {("stripe", None, 3), ("other", "Odd", 2)}
    steps = {tuple(r) for r in status_transitions(deliveries).collect()}
    assert steps == {("stripe", "processing", "completed", 1, 1), ("stripe", "completed", None, 1, 1)}


def test_names_show_the_latest_build(spark, small_dir, odd_dir, scratch):
    for folder in (small_dir, odd_dir):
        jobs.run_models(spark, folder, scratch)
        if folder == small_dir:
            models.publish_names(spark, scratch)
        session = spark.newSession()
        for name, schema in schemas.MART_SCHEMAS.items():
            assert session.table(name).columns == schema.fieldNames()
        want = duck(folder).execute(reference_sql("processor_totals")).fetchall()
        assert_same_rows(session.sql(jobs.SUMMARY_TEXT).collect(), want)


def test_new_accounts_get_defaults_only_for_absent_columns(spark):
    new = spark.createDataFrame([("ABC", None), ("ABC", None)], "processor_id string, status string")
    rows = conform.complete_merchants(new).collect()
    assert len({r.id for r in rows}) == 2 and all(re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r.id) for r in rows)
    assert len({(r.created_at, r.updated_at) for r in rows}) == 1 and rows[0].created_at == rows[0].updated_at
    assert all(r.processor_id == "abc" and r.status is None and r.activated_at is None for r in rows)
    kept = conform.complete_merchants(spark.createDataFrame([("X",), (None,)], "id string")).collect()
    assert [r.id for r in kept] == ["x", None]


def test_profile_of_empty_and_null_columns(spark):
    tables = {"none": spark.createDataFrame([], "a string"), "some": spark.createDataFrame([("", None), ("é", None), ("é", None)], "a string, b int")}
    got = {tuple(r) for r in profile(tables).collect()}
    assert got == {("none", "a", 0, 0, 0, 0, None, None), ("some", "a", 3, 0, 2, 2, 0, 1), ("some", "b", 3, 3, 0, 0, None, None)}


def test_large_tables_are_judged_in_more_tasks(spark, small_dir, scratch, monkeypatch):
    usual = jobs.publish_valid_transactions(spark, small_dir, f"{scratch}/usual").drop("id").collect()
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    fact = scan(spark, f"{scratch}/usual", "transactions", schemas.TRANSACTIONS)
    latest = latest_status_per_transaction(read_deliveries(spark, small_dir))
    judged = acceptance.judge_transactions(fact, read_raw(spark, small_dir, ["processors"])["processors"], latest)
    assert judged.rdd.getNumPartitions() == -(-fact.count() // 100) > 8
    assert_same_rows(judged.where("broken_rule IS NULL").drop("id", "broken_rule").collect(), [tuple(r) for r in usual])
