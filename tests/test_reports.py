"""Reports over the fact agree with their DuckDB reference queries on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from conflux import jobs
from conflux.functions.columns import build_time
from conflux.operators import reports
from conflux.reference_sql import reference_sql
from tests.conftest import assert_same_rows, duck

REPORTS = [
    "processor_summary",
    "processor_totals",
    "payment_method_mix",
    "customer_country_volume",
    "status_by_processor",
    "currency_totals_by_processor",
    "monthly_processor_volume",
    "daily_processor_volume",
    "merchant_totals",
    "merchant_currency_volume",
    "top_merchants_by_processor",
    "volume_at_inactive_merchants",
    "volume_at_inactive_processors",
    "business_totals_by_merchant_code",
    "merchant_accounts_by_business",
    "find_by_merchant_reference",
    "latest_status_per_transaction",
    "status_transitions",
    "reconcile_feeds_with_fact",
    "check_mart_length",
    "duplicate_transaction_ids",
    "profile_raw_tables",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_reference(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, path).collect()
    want = duck(path).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)


def test_summary_is_ordered_busiest_first(spark, mid_dir):
    rows = jobs.processor_summary(spark, mid_dir).collect()
    counts = [r.transaction_count for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert {r.processor for r in rows} == {"Stripe", "Adyen", "Rapyd", "Checkout.com"}


def _fact_sql(select: str, where: str = "TRUE") -> str:
    return reference_sql("processor_totals").replace("SELECT * FROM __result", f"SELECT {select} FROM t WHERE {where}")


FACT_COLUMNS = [
    "processor_id", "merchant_id", "transaction_id", "merchant_reference_number", "transaction_type", "status",
    "amount", "currency", "payment_method_type", "network", "customer_country", "created_at", "year", "month", "day",
]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approx_merchant_count_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {r.processor: r for r in jobs.processor_summary(spark, path).collect()}
    for r in jobs.approx_merchant_count_by_processor(spark, path).collect():
        assert r.transaction_count == exact[r.processor].transaction_count
        assert abs(r.merchant_count_approx - exact[r.processor].merchant_count) <= 0.05 * exact[r.processor].merchant_count


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approx_percentiles_rank_within_one_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    sql = reference_sql("processor_totals").replace(
        "SELECT * FROM __result",
        "SELECT p.display_name, t.amount FROM t JOIN proc p ON p.pid = t.processor_id WHERE t.amount IS NOT NULL",
    )
    amounts: dict[str, list[int]] = {}
    for name, amount in con.execute(sql).fetchall():
        amounts.setdefault(name, []).append(amount)
    for r in jobs.approx_amount_percentiles_by_processor(spark, path).collect():
        values = sorted(amounts[r.processor])
        n = len(values)
        assert r.amount_count == n
        for q, got in ((0.5, r.amount_p50), (0.9, r.amount_p90), (0.99, r.amount_p99)):
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.processor, q, got)
        assert r.amount_p50 <= r.amount_p90 <= r.amount_p99


def test_preview_is_ten_fact_rows(spark, small_dir):
    rows = jobs.preview_transactions(spark, small_dir).collect()
    assert len(rows) == 10 and len(rows[0]) == 45
    fact = {tuple(r) for r in duck(small_dir).execute(_fact_sql(", ".join(FACT_COLUMNS))).fetchall()}
    for r in rows:
        assert tuple(r[c] for c in FACT_COLUMNS) in fact and r.id


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lookups_match_reference(spark, request, folder):
    path = request.getfixturevalue(folder)
    con = duck(path)
    select = ", ".join(FACT_COLUMNS)
    week = _fact_sql(
        select,
        "processor_id = (SELECT pid FROM proc WHERE name = 'stripe') AND status = 'failed' "
        "AND created_at >= TIMESTAMP '2024-11-25 00:00:00' AND created_at < TIMESTAMP '2024-12-02 00:00:00'",
    )
    got = jobs.transactions_by_status_and_week(spark, path).select(*FACT_COLUMNS).collect()
    assert_same_rows(got, con.execute(week).fetchall())
    busiest = con.execute(_fact_sql(
        "merchant_id", "merchant_id IS NOT NULL"
    ).replace("SELECT merchant_id FROM t WHERE merchant_id IS NOT NULL",
              "SELECT merchant_id FROM t WHERE merchant_id IS NOT NULL GROUP BY merchant_id "
              "ORDER BY count(*) DESC, merchant_id LIMIT 1")).fetchall()[0][0]
    month = _fact_sql(
        select,
        f"merchant_id = '{busiest}' AND created_at >= TIMESTAMP '2024-06-01 00:00:00' "
        "AND created_at < TIMESTAMP '2024-07-01 00:00:00'",
    )
    got = jobs.transactions_for_merchant_month(spark, path).select(*FACT_COLUMNS).collect()
    assert_same_rows(got, con.execute(month).fetchall())


def test_reports_from_stored_marts_match_reference(spark, odd_dir, scratch):
    import os

    from conflux.plans import models, reporting
    from conflux.sources.tables import read_raw

    marts_dir, reports_dir = os.path.join(scratch, "marts"), os.path.join(scratch, "reports")
    models.run_models(spark, read_raw(spark, odd_dir), marts_dir)
    counts = {r.report: r.row_count for r in reporting.publish_reports(spark, marts_dir, reports_dir).collect()}
    assert set(counts) == set(reporting.REPORTS)
    con = duck(odd_dir)
    for name in reporting.REPORTS:
        stored = spark.read.parquet(os.path.join(reports_dir, f"{name}.parquet")).collect()
        assert_same_rows(stored, con.execute(reference_sql(name)).fetchall())


def test_lookups_and_build_times_ignore_the_time_zone_of_the_process(spark):
    rows = [("2024-05-31 23:59:59",), ("2024-06-01 00:00:00",), ("2024-06-30 23:59:59",), ("2024-07-01 00:00:00",)]
    table = spark.createDataFrame(rows, "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS created_at")
    before, zone = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    try:
        os.environ["TZ"] = "America/Los_Angeles"
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        june = reports.time_range(dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))
        assert table.where(june).count() == 2
        built = spark.range(1).select(build_time(dt.datetime(2024, 6, 1)).cast("double").alias("s")).first().s
        assert built == dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc).timestamp()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reports_without_merchants_do_not_shuffle_by_merchant(spark, small_dir):
    plan = jobs.daily_processor_volume(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("merchant" in line or "account" in line for line in shuffles)
