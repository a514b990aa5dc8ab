"""Tables that change by commits: nothing is half visible, and no row is lost or doubled."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from conflux import jobs, schemas
from conflux.plans import compaction, models
from conflux.sources import csv_feeds, versions
from conflux.sources.tables import read_marts, read_raw, scan
from tests.conftest import assert_same_rows
from tests.landing import export, raw_table


class Stopped(Exception):
    """Stands for a process that ends here."""


def stop(*args, **kwargs):
    raise Stopped


def write(spark, folder, name, values):
    return versions.write_part(spark.createDataFrame([(v,) for v in values], "v int"), folder, name)


def values(spark, folder, name):
    return sorted(r.v for r in scan(spark, folder, name).collect())


def test_several_tables_change_in_one_step(spark, scratch):
    first = {name: write(spark, scratch, name, [1, 2]) for name in ("a", "b")}
    assert versions.history(spark, scratch).live == {}
    versions.commit(spark, scratch, first)
    started = scan(spark, scratch, "a")
    more = {"a": write(spark, scratch, "a", [3])}
    assert values(spark, scratch, "a") == [1, 2]
    versions.commit(spark, scratch, more)
    assert values(spark, scratch, "a") == [1, 2, 3] and values(spark, scratch, "b") == [1, 2]
    versions.commit(spark, scratch, {name: write(spark, scratch, name, [9]) for name in ("a", "b")}, replace=True)
    assert values(spark, scratch, "a") == values(spark, scratch, "b") == [9]
    # A reader that began before keeps its rows.
    assert sorted(r.v for r in started.collect()) == [1, 2]
    assert len(versions.dropped_parts(spark, scratch)) == 3


def test_a_label_counts_once(spark, scratch):
    assert versions.commit(spark, scratch, {"a": write(spark, scratch, "a", [1])}, label="load 1")
    assert not versions.commit(spark, scratch, {"a": write(spark, scratch, "a", [1])}, label="load 1")
    assert values(spark, scratch, "a") == [1]


def test_of_two_replacements_of_the_same_part_one_counts(spark, scratch):
    versions.commit(spark, scratch, {"a": write(spark, scratch, "a", [1])})
    old = versions.history(spark, scratch).live["a"]
    versions.commit(spark, scratch, {"a": write(spark, scratch, "a", [2])}, {"a": old})
    versions.commit(spark, scratch, {"a": write(spark, scratch, "a", [5])})
    with pytest.raises(versions.ConcurrentChange):
        versions.commit(spark, scratch, {"a": write(spark, scratch, "a", [3])}, {"a": old})
    assert values(spark, scratch, "a") == [2, 5]


def landed(spark, small_dir, scratch):
    exports = {}
    for table in schemas.RAW_TABLES:
        exports[table] = os.path.join(scratch, "landing", table)
        export(raw_table(spark, small_dir, table).limit(50), exports[table])
    return exports


@pytest.mark.parametrize("where", ["write_part", "commit"])
def test_a_stopped_load_adds_nothing_and_its_repetition_each_row_once(spark, small_dir, scratch, monkeypatch, where):
    exports, raw = landed(spark, small_dir, scratch), os.path.join(scratch, "raw")
    before = csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "s1"), load_id="monday").collect()
    real = getattr(csv_feeds, where)

    def fails_for_rapyd(df, folder, name):
        return stop() if name == "rapyd_transactions" else real(df, folder, name)

    monkeypatch.setattr(csv_feeds, where, fails_for_rapyd if where == "write_part" else stop)
    with pytest.raises(Stopped):
        csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, "s2"), load_id="tuesday")
    assert {t: df.count() for t, df in read_raw(spark, raw).items()} == dict(map(tuple, before))
    monkeypatch.undo()
    for folder in ("s3", "s4"):
        csv_feeds.load_exports(spark, exports, raw, os.path.join(scratch, folder), load_id="tuesday")
        assert {t: df.count() for t, df in read_raw(spark, raw).items()} == {t: 2 * n for t, n in before}


def test_marts_stay_whole_while_the_next_run_fails(spark, small_dir, odd_dir, scratch, monkeypatch):
    jobs.run_models(spark, small_dir, scratch)
    want = {name: df.count() for name, df in read_marts(spark, scratch).items()}
    monkeypatch.setattr(models, "write_fact", stop)
    with pytest.raises(Stopped):
        jobs.run_models(spark, odd_dir, scratch)
    assert {name: df.count() for name, df in read_marts(spark, scratch).items()} == want


def test_comparison_shows_rows_missing_from_the_stored_fact(spark, small_dir, scratch):
    jobs.build_transactions_mart(spark, small_dir, scratch)
    complete = jobs.reconcile_feeds_with_fact(spark, small_dir, scratch).collect()
    fact = scan(spark, scratch, "transactions", schemas.TRANSACTIONS)
    lost = fact.where("month = 6").select("id").first().id
    path = versions.new_part(scratch, "transactions")
    fact.where(fact.id != lost).write.partitionBy("year", "month").parquet(path)
    versions.commit(spark, scratch, {"transactions": path}, replace=True)
    now = jobs.reconcile_feeds_with_fact(spark, small_dir, scratch).collect()
    assert sum(r.fact_rows for r in complete) - sum(r.fact_rows for r in now) == 1
    assert sum(r.fact_rows for r in complete if r.month and r.month.month == 6) - sum(r.fact_rows for r in now if r.month and r.month.month == 6) == 1


def appended(spark, fact, folder, times=4):
    for i in range(times):
        path = versions.new_part(folder, "transactions")
        fact.where(f"pmod(hash(id), {times}) = {i}").repartition(3).write.partitionBy("year", "month").parquet(path)
        versions.commit(spark, folder, {"transactions": path})


def test_compaction_keeps_every_row_and_merges_files(spark, small_dir, scratch, monkeypatch):
    fact = jobs.build_transactions_mart(spark, small_dir, os.path.join(scratch, "build"))
    folder = os.path.join(scratch, "live")
    appended(spark, fact, folder)
    want = [tuple(r) for r in fact.collect()]

    monkeypatch.setattr(compaction, "commit", stop)
    with pytest.raises(Stopped):
        compaction.compact_fact(spark, folder)
    assert scan(spark, folder, "transactions").count() == len(want)
    monkeypatch.undo()

    first = compaction.compact_fact(spark, folder).collect()
    assert_same_rows(scan(spark, folder, "transactions", schemas.TRANSACTIONS).collect(), want)
    assert sum(r.row_count for r in first) == len(want) and {r.files_after for r in first} == {1}
    assert all(r.files_before > 1 for r in first if r.row_count > 20)
    assert any(r.year is None for r in first)

    parts = versions.history(spark, folder).live
    again = compaction.compact_fact(spark, folder).collect()
    assert versions.history(spark, folder).live == parts
    assert all(r.files_before == r.files_after == 1 for r in again)


def test_compaction_leaves_large_files_alone(spark, small_dir, scratch):
    fact = jobs.build_transactions_mart(spark, small_dir, os.path.join(scratch, "build"))
    folder = os.path.join(scratch, "live")
    appended(spark, fact, folder, 1)
    large = versions.history(spark, folder).live["transactions"]
    appended(spark, fact.where("month = 6").limit(8), folder, 3)
    sizes = {part: [] for part in versions.history(spark, folder).live["transactions"]}
    for path in Path(folder, "transactions").rglob("*.parquet"):
        sizes[path.parts[len(Path(folder).parts) + 1].removeprefix("part=")].append(path.stat().st_size)
    means = {part: sum(s) / len(s) for part, s in sizes.items()}
    # Between the sizes of the large part's files and the small ones', once halved.
    compaction.compact_fact(spark, folder, file_bytes=int(means[large[0]] + max(m for p, m in means.items() if p != large[0])))
    live = versions.history(spark, folder).live["transactions"]
    assert len(live) == 2 and large[0] in live


def test_merged_files_are_bounded_by_rows(spark, small_dir, scratch):
    fact = jobs.build_transactions_mart(spark, small_dir, os.path.join(scratch, "build"))
    folder = os.path.join(scratch, "live")
    appended(spark, fact, folder)
    want = [tuple(r) for r in fact.collect()]
    # Otherwise Spark merges the tasks of so few rows, and with them their files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = compaction.compact_fact(spark, folder, file_rows=40).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert_same_rows(scan(spark, folder, "transactions", schemas.TRANSACTIONS).collect(), want)
    assert all(r.files_after <= min(r.files_before, -(-r.row_count // 40)) for r in merged)
    assert any(r.files_after > 1 for r in merged)
