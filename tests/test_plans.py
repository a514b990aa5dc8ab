"""Physical plans: no Python in the hot path, pruned scans, pushed filters, split skew."""

from __future__ import annotations

import os
import re

import pytest

from conflux import jobs, schemas
from conflux.operators.conform import stage
from conflux.providers import STRIPE

PLAN_JOBS = [
    "processor_summary", "payment_method_mix", "merchant_totals", "top_merchants_by_processor",
    "business_totals_by_merchant_code", "approx_amount_percentiles_by_processor", "check_foreign_key",
    "unresolved_merchant_keys", "transactions_by_status_and_week", "find_by_merchant_reference",
]


def plan_text(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_in_plans(spark, small_dir, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", text)


def test_summary_reads_only_needed_columns(spark, small_dir, capsys):
    text = plan_text(jobs.processor_summary(spark, small_dir), capsys)
    feeds = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", text) if "amount" in s]
    assert len(feeds) == 4
    for schema in feeds:
        fields = re.findall(r"(\w+):", schema)
        assert len(fields) == 2, schema


def test_lookup_time_filter_reaches_every_feed_scan(spark, small_dir, capsys):
    text = plan_text(jobs.transactions_by_status_and_week(spark, small_dir), capsys)
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", text)
    time_filters = [p for p in pushed if "GreaterThanOrEqual" in p and "LessThan" in p]
    assert len(time_filters) == 4


def test_hot_merchant_key_is_split_by_adaptive_execution(spark, scratch, capsys):
    # Made-up feed where one merchant key carries a third of the rows.
    rows = []
    for i in range(30_000):
        key = "acct_hot" if i % 3 == 0 else (None if i % 97 == 0 else f"acct_{i % 500}")
        rows.append((f"ch_{i}", 100, "usd", "succeeded", "card", "visa", "0001", None, "US", key, None, "{}"))
    feed_path = os.path.join(scratch, "feed")
    spark.createDataFrame(rows, schemas.RAW_SCHEMAS["stripe_transactions"]).repartition(8).write.parquet(feed_path)
    merchants = spark.createDataFrame(
        [(f"m-{k}", "P-1", f"acct_{k}", None, "L", "D", "US", "active") for k in [*range(500), "hot"]],
        schemas.RAW_SCHEMAS["merchants"],
    )
    processors = spark.createDataFrame([("p-1", "stripe", "Stripe", "production", True)], schemas.RAW_SCHEMAS["processors"])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        staged = stage(spark.read.parquet(feed_path), processors, merchants, STRIPE)
        counted = staged.groupBy("merchant_id").count()
        result = {r.merchant_id: r["count"] for r in counted.collect()}
        text = plan_text(counted, capsys)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert result["m-hot"] == 10_000
    assert sum(result.values()) == 30_000
    assert "SortMergeJoin" in text
    assert re.search(r"isSkewJoin=true|skew=true", text, re.IGNORECASE)


def test_lookup_on_stored_fact_prunes_partitions(spark, small_dir, scratch, capsys):
    import datetime as dt

    from conflux.operators import marts, reports
    from conflux.sources.sinks import read_fact, write_fact
    from conflux.sources.tables import read_raw

    raw = read_raw(spark, small_dir)
    stored = read_fact(spark, write_fact(marts.transactions_fact(raw), scratch))
    found = reports.transactions_by_status_and_week(
        stored, raw["processors"], "stripe", "failed", dt.datetime(2024, 11, 25), dt.datetime(2024, 12, 2)
    )
    text = plan_text(found, capsys)
    partition_filters = re.findall(r"PartitionFilters: \[([^\n]*)\]", text)
    assert any("year" in p and "month" in p for p in partition_filters)
    assert found.count() == jobs.transactions_by_status_and_week(spark, small_dir).count()


def test_reports_aggregate_feeds_before_the_merchant_join(spark, small_dir, capsys):
    text = plan_text(jobs.processor_summary(spark, small_dir), capsys)
    tree = text.split("\n\n")[0].splitlines()
    joins = [i for i, line in enumerate(tree) if "LeftOuter" in line]
    assert len(joins) == 1
    below = tree[joins[0] + 1:]
    assert "Union" in below[0]
    branches = [line for line in below if line.lstrip(" :").startswith(("+- HashAggregate", ":- HashAggregate"))]
    assert len(branches) >= 4


def test_report_rollup_collapses_a_hot_account_before_the_join(spark, scratch):
    from pyspark.sql import functions as F

    from conflux.operators import marts, reports
    from conflux.operators.conform import keyed_feed, rollup_keys

    # Made-up feed where one merchant key carries a third of the rows.
    rows = [
        (f"ch_{i}", i % 1000, "usd", "succeeded", "card", "visa", "0001", None, "US",
         "acct_hot" if i % 3 == 0 else f"acct_{i % 50}", None, "{}")
        for i in range(9_000)
    ]
    feed = spark.createDataFrame(rows, schemas.RAW_SCHEMAS["stripe_transactions"])
    processors = spark.createDataFrame([("p-1", "stripe", "Stripe", "production", True)], schemas.RAW_SCHEMAS["processors"])
    merchants = spark.createDataFrame(
        [(f"m-{k}", "p-1", f"acct_{k}", None, "L", "D", "US", "active") for k in range(50)]
        + [(f"m-hot-{n}", "p-1", "acct_hot", None, "L", "D", "US", "active") for n in (1, 2)],
        schemas.RAW_SCHEMAS["merchants"],
    )
    rolled = rollup_keys(keyed_feed(feed, processors, STRIPE))
    assert rolled.count() == 51
    hot = rolled.where(F.col("__merchant_key") == "acct_hot").collect()
    assert len(hot) == 1 and hot[0].rows == 3_000
    raw = {"stripe_transactions": feed, "processors": processors, "merchants": merchants}
    volumes = marts.transactions_volumes(raw, providers=[STRIPE])
    summary = reports.processor_summary(volumes, processors).collect()[0]
    # The hot key matches two accounts, so its 3,000 rows count twice, as in the fact.
    assert summary.transaction_count == 9_000 + 3_000
    assert summary.merchant_count == 52


@pytest.mark.parametrize("name", ["check_primary_key", "check_natural_key", "check_not_null", "check_foreign_key"])
def test_audits_read_account_ids_only_for_rolled_up_keys(spark, small_dir, capsys, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir), capsys)
    tree = text.split("\n\n")[0].splitlines()
    joins = [i for i, line in enumerate(tree) if "LeftOuter" in line]
    # Single transactions meet only the short list of repeated accounts, one join a feed; one more resolves all rollups.
    assert len(joins) == {"check_foreign_key": 1, "check_not_null": 5}.get(name, 4)
    if name in ("check_foreign_key", "check_not_null"):
        assert any("Union" in tree[i + 1] for i in joins)
