"""File-stream jobs: every landed row counts exactly once across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conflux import jobs, schemas
from conflux.operators import reports
from conflux.operators.conform import MERCHANT_KEY, resolve_keys, rollup_keys
from conflux.operators.contracts import fit_to_length
from conflux.providers import PROVIDERS
from conflux.sources.tables import read_raw, scan
from conflux.sources.versions import history
from conflux.streaming import files, live, running_summary
from tests.conftest import assert_same_rows
from tests.landing import export, raw_table

def halves(df, time_column="created_at"):
    early = F.col(time_column) < F.lit("2024-07-01 00:00:00").cast("timestamp_ntz")
    return df.where(early), df.where(~early | F.col(time_column).isNull())


def test_sync_takes_each_file_once(spark, small_dir, scratch):
    table = "stripe_transactions"
    feed = raw_table(spark, small_dir, table)
    first, second = halves(feed)
    landing, raw_path, ckpt = (os.path.join(scratch, x) for x in ("landing", "raw", "ckpt"))
    export(first, landing)
    files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    assert scan(spark, raw_path, table).count() == first.count()
    export(second, landing, mode="append")
    files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    got = scan(spark, raw_path, table).select(*schemas.RAW_SCHEMAS[table].fieldNames())
    want = feed.withColumn("currency", fit_to_length("currency", 3))
    assert_same_rows(got.collect(), [tuple(r) for r in want.collect()])


def _land_feeds(spark, folder, scratch, part):
    landing = {}
    for p in PROVIDERS:
        path = os.path.join(scratch, "landing", p.source_table)
        feed = raw_table(spark, folder, p.source_table)
        export(halves(feed, p.raw_column("created_at"))[part], path, mode="append")
        landing[p.source_table] = path
    return landing


def test_live_summary_and_daily_volume_match_batch(spark, small_dir, scratch):
    registries = read_raw(spark, small_dir, ["processors", "merchants"])
    proc, merch = registries["processors"], registries["merchants"]
    reports_dir, ckpt_s, ckpt_d = (os.path.join(scratch, x) for x in ("reports", "ckpt_s", "ckpt_d"))

    def run():
        live.stream_processor_summary(spark, landing, proc, merch, reports_dir, ckpt_s).awaitTermination()
        live.stream_daily_volume(spark, landing, proc, merch, reports_dir, ckpt_d).awaitTermination()

    landing = _land_feeds(spark, small_dir, scratch, 1)
    run()
    _land_feeds(spark, small_dir, scratch, 0)
    run()
    run()
    summary = scan(spark, reports_dir, "processor_summary")
    assert_same_rows(summary.collect(), [tuple(r) for r in jobs.processor_summary(spark, small_dir).collect()])
    daily = spark.read.parquet(os.path.join(reports_dir, "daily_processor_volume.parquet"))
    assert_same_rows(daily.collect(), [tuple(r) for r in jobs.daily_processor_volume(spark, small_dir).collect()])


def test_running_summary_adds_each_batch_once_and_follows_the_registry(spark, scratch, monkeypatch):
    # Made-up accounts and payments: two processors share a display name, one account has two keys.
    monkeypatch.setattr(running_summary, "MERGE_AT", 2)
    schema = "id string, name string, display_name string, is_active boolean"
    processors = spark.createDataFrame([("p1", "one", "Cards", True), ("p2", "two", "Cards", True), ("p3", "three", None, True)], schema)
    accounts = [("m1", "p1", "a"), ("m1", "p1", "b"), ("m1", "p2", "c"), ("m2", "p2", "d"), ("m3", "p3", "a")]
    late = [("m4", "p1", "late"), ("m5", "p1", "late")]
    rows = [("p1", "a", 5), ("p1", "b", None), ("p2", "c", 7), ("p1", "late", 10), ("p3", "a", 1), ("p2", "d", 2), ("p1", None, 3), ("p1", "a", 4)]

    def frames(accounts, rows):
        keyed = spark.createDataFrame([(*r, None) for r in rows], f"processor_id string, {MERCHANT_KEY} string, amount long, created_at timestamp_ntz")
        return keyed, spark.createDataFrame(accounts, "id string, processor_id string, external_merchant_id string")

    def check(accounts, so_far):
        keyed, merchants = frames(accounts, so_far)
        want = reports.processor_summary(resolve_keys(rollup_keys(keyed), merchants), processors)
        assert_same_rows(scan(spark, scratch, "processor_summary").collect(), [tuple(r) for r in want.collect()])

    for i in range(0, len(rows), 2):
        known = accounts if i < 6 else accounts + late
        keyed, merchants = frames(known, rows[i : i + 2])
        state = running_summary.registry_state(processors, merchants)
        assert running_summary.add_batch(keyed, processors, merchants, scratch, state, f"batch {i}")
        assert not running_summary.add_batch(keyed, processors, merchants, scratch, state, f"batch {i}")
        check(known, rows[: i + 2])


def test_running_summary_reads_earlier_volumes_only_after_a_registry_change(spark, scratch, monkeypatch):
    # Made-up rows for the test.
    processors = spark.createDataFrame([("p1", "one", "Cards", True)], "id string, name string, display_name string, is_active boolean")
    merchants = spark.createDataFrame([("m1", "p1", "a")], "id string, processor_id string, external_merchant_id string")
    keyed = spark.createDataFrame([("p1", "a", 5, None)], f"processor_id string, {MERCHANT_KEY} string, amount long, created_at timestamp_ntz")
    read, plain = [], running_summary.read_parts

    def noted(spark, folder, name, *rest):
        read.append(name)
        return plain(spark, folder, name, *rest)

    monkeypatch.setattr(running_summary, "read_parts", noted)
    for label, registry in (("1", "old"), ("2", "old"), ("3", "new")):
        read.clear()
        running_summary.add_batch(keyed, processors, merchants, scratch, registry, label)
        assert ("merchant_volumes" in read) == (registry == "new")
    assert [tuple(r) for r in scan(spark, scratch, "processor_summary").collect()] == [("Cards", 3, 15, 5.0, 1)]


def test_live_fact_matches_batch_fact(spark, small_dir, scratch):
    registries = read_raw(spark, small_dir, ["processors", "merchants"])
    folder, ckpt = os.path.join(scratch, "marts"), os.path.join(scratch, "ckpt")
    landing = _land_feeds(spark, small_dir, scratch, 0)
    live.stream_stage_transactions(spark, landing, registries["processors"], registries["merchants"], folder, ckpt).awaitTermination()
    ids_before = {r.id for r in scan(spark, folder, "transactions", schemas.TRANSACTIONS).select("id").collect()}
    _land_feeds(spark, small_dir, scratch, 1)
    live.stream_stage_transactions(spark, landing, registries["processors"], registries["merchants"], folder, ckpt).awaitTermination()
    stored = scan(spark, folder, "transactions", schemas.TRANSACTIONS)
    assert ids_before <= {r.id for r in stored.select("id").collect()}
    cols = [c for c in schemas.TRANSACTIONS.fieldNames() if c != "id"]
    batch = jobs.build_transactions_mart(spark, small_dir).select(*cols)
    assert_same_rows(stored.select(*cols).collect(), [tuple(r) for r in batch.collect()])


def test_bounded_batches_still_take_every_file_once(spark, small_dir, scratch):
    table = "stripe_transactions"
    feed = raw_table(spark, small_dir, table)
    landing, raw_path, ckpt = (os.path.join(scratch, x) for x in ("landing", "raw", "ckpt"))
    export(feed.repartition(4), landing)
    query = files.sync_feed(spark, table, landing, raw_path, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
    assert scan(spark, raw_path, table).count() == feed.count()


def test_malformed_file_fails_its_batch_and_commits_nothing(spark, small_dir, scratch):
    table = "stripe_transactions"
    feed = raw_table(spark, small_dir, table)
    landing, raw_path, ckpt = (os.path.join(scratch, x) for x in ("landing", "raw", "ckpt"))
    export(feed, landing)
    files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    before = scan(spark, raw_path, table).count()
    # A deliberately malformed export line, made up for the test.
    with open(os.path.join(landing, "part-late-broken.csv"), "w") as f:
        f.write(",".join(schemas.RAW_SCHEMAS[table].fieldNames()) + "\n")
        f.write("ch_bad,not-a-number,usd,succeeded,card,visa,0001,a@example.com,US,acct,2024-01-01 00:00:00,{}\n")
    with pytest.raises(StreamingQueryException):
        files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    assert scan(spark, raw_path, table).count() == before


def test_large_files_are_parsed_by_several_tasks_and_keep_fields_that_span_lines(spark, small_dir, scratch):
    table = "stripe_transactions"
    feed = raw_table(spark, small_dir, table).withColumn("currency", fit_to_length("currency", 3))
    spanning = feed.limit(5).withColumn("merchant_id", F.lit("one\ntwo, \"three\""))
    landing, raw_path, ckpt = (os.path.join(scratch, x) for x in ("landing", "raw", "ckpt"))
    os.makedirs(landing)
    for df, name in ((feed, "a large + odd [1] file.csv"), (spanning, "spanning.csv")):
        folder = export(df.coalesce(1), os.path.join(scratch, "out", name))
        (written,) = (f for f in os.listdir(folder) if f.endswith(".csv"))
        os.link(os.path.join(folder, written), os.path.join(landing, name))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        names = [r.file for r in spark.read.text(landing).select(F.col("_metadata.file_path").alias("file")).distinct().collect()]
        large = files.read_arrived(spark, [name for name in names if "large" in name], table)
        assert large.select(F.spark_partition_id()).distinct().count() > 1
        files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = scan(spark, raw_path, table).select(*feed.columns)
    assert_same_rows(got.collect(), [tuple(r) for r in feed.unionByName(spanning).collect()])


def test_blank_lines_fail_their_batch(spark, small_dir, scratch):
    table = "stripe_transactions"
    landing, raw_path, ckpt = (os.path.join(scratch, x) for x in ("landing", "raw", "ckpt"))
    export(raw_table(spark, small_dir, table).coalesce(1), landing)
    (name,) = (f for f in os.listdir(landing) if f.endswith(".csv"))
    # A blank line, added for the test.
    with open(os.path.join(landing, name)) as whole, open(os.path.join(landing, "late.csv"), "w") as f:
        f.write(whole.read() + "\n")
    with pytest.raises(StreamingQueryException, match="blank lines"):
        files.sync_feed(spark, table, landing, raw_path, ckpt).awaitTermination()
    assert history(spark, raw_path).live == {}
