"""Stored marts read back with the contract's columns, types, layout and row contents."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from conflux import jobs, schemas
from conflux.operators import conform, marts
from conflux.reference_sql import reference_sql
from conflux.operators.reports import month_filter
from conflux.sources.sinks import read_fact, write_fact
from conflux.sources.tables import read_marts, read_raw
from conflux.sources.versions import history
from tests.conftest import assert_same_rows, duck


def names_and_types(schema):
    return [(f.name, f.dataType) for f in schema]


def test_transactions_mart_round_trip(spark, odd_dir):
    fact = jobs.build_transactions_mart(spark, odd_dir)
    assert names_and_types(fact.schema) == names_and_types(schemas.TRANSACTIONS)
    cols = [c for c in schemas.TRANSACTIONS.fieldNames() if c != "id"]
    select = ", ".join(c if c in {
        "processor_id", "merchant_id", "transaction_id", "merchant_reference_number", "transaction_type", "status",
        "amount", "currency", "payment_method_type", "network", "customer_country", "created_at", "year", "month",
        "day"} else "NULL" for c in cols)
    sql = reference_sql("processor_totals").replace("SELECT * FROM __result", f"SELECT {select} FROM t")
    assert_same_rows(fact.select(*cols).collect(), duck(odd_dir).execute(sql).fetchall())
    ids_first = sorted(r.id for r in fact.select("id").collect())
    ids_again = sorted(r.id for r in fact.select("id").collect())
    assert ids_first == ids_again and len(set(ids_first)) == len(ids_first)


def test_dimension_marts(spark, odd_dir):
    processors = jobs.build_processors_mart(spark, odd_dir)
    merchants = jobs.build_merchants_mart(spark, odd_dir)
    assert names_and_types(processors.schema) == names_and_types(schemas.PROCESSORS)
    assert names_and_types(merchants.schema) == names_and_types(schemas.MERCHANTS)
    con = duck(odd_dir)
    assert processors.count() == con.execute("SELECT count(*) FROM processors").fetchall()[0][0]
    assert merchants.count() == con.execute("SELECT count(*) FROM merchants").fetchall()[0][0]
    p = processors.collect()
    assert all(r.id == r.id.lower() for r in p)
    assert {(r.supports_partial_capture, r.supports_partial_refund, r.supports_recurring) for r in p} == {(False, True, False)}
    assert len({(r.created_at, r.updated_at) for r in p}) == 1 and p[0].created_at == p[0].updated_at
    stamps = merchants.select("activated_at", "created_at", "updated_at").distinct().collect()
    assert len(stamps) == 1 and len(set(stamps[0])) == 1


def test_layout_partitions_and_orders(spark, small_dir, scratch, capsys):
    raw = read_raw(spark, small_dir)
    fact = marts.transactions_fact(raw)
    path = write_fact(fact, scratch)
    months = {os.path.basename(p) for p in glob.glob(os.path.join(path, "year=*", "month=*"))}
    assert months and all(m.startswith("month=") for m in months)
    stored = read_fact(spark, path)
    total = stored.count()
    june = stored.where(month_filter(dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1)))
    june.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [" in plan and "year" in plan
    assert june.count() == stored.where((F.col("year") == 2024) & (F.col("month") == 6)).count()
    assert june.count() < total
    key = ["processor_id", "merchant_id", "status", "created_at"]
    for f in glob.glob(os.path.join(path, "year=*", "month=*", "*.parquet"))[:20]:
        rows = [tuple(r) for r in spark.read.parquet(f).select(*key).collect()]
        norm = [tuple((x is not None, x) for x in r) for r in rows]
        assert norm == sorted(norm)


def test_layout_job_reads_back_same_rows(spark, small_dir):
    stored = jobs.layout_transactions(spark, small_dir)
    assert names_and_types(stored.schema) == names_and_types(schemas.TRANSACTIONS)
    want = duck(small_dir).execute(reference_sql("run_models")).fetchall()
    assert stored.count() == dict(want)["transactions"]


def test_defaults_fill_only_absent_columns(spark):
    # Made-up registry rows for the test.
    rows = spark.createDataFrame(
        [("AB5C0000-0000-0000-0000-000000000001", "p1", "P1", "production", None)],
        schemas.RAW_SCHEMAS["processors"],
    )
    kept = conform.apply_defaults(rows, schemas.PROCESSORS, schemas.PROCESSOR_DEFAULTS).collect()[0]
    assert kept.is_active is None and kept.id == "ab5c0000-0000-0000-0000-000000000001"
    assert (kept.supports_partial_capture, kept.supports_partial_refund, kept.supports_recurring) == (False, True, False)
    assert kept.api_version is None and kept.supported_currencies is None
    assert kept.created_at == kept.updated_at and kept.created_at is not None
    absent = conform.apply_defaults(rows.drop("is_active"), schemas.PROCESSORS, schemas.PROCESSOR_DEFAULTS).collect()[0]
    assert absent.is_active is True


def test_create_layers_makes_typed_empty_tables(spark, scratch):
    from conflux.sources.sinks import create_layers

    raw, marts_dir = os.path.join(scratch, "raw"), os.path.join(scratch, "marts")
    paths = create_layers(spark, raw, marts_dir)
    assert len(paths) == 9
    for name, df in read_raw(spark, raw).items():
        assert df.count() == 0 and names_and_types(df.schema) == names_and_types(schemas.RAW_SCHEMAS[name])
    for name, df in read_marts(spark, marts_dir).items():
        assert df.count() == 0 and names_and_types(df.schema) == names_and_types(schemas.MART_SCHEMAS[name])
    before = history(spark, marts_dir).live
    create_layers(spark, raw, marts_dir)
    assert history(spark, marts_dir).live == before


def test_a_small_registry_spares_the_build_a_shuffle_of_all_transactions(spark, small_dir, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        marts.filled_fact(read_raw(spark, small_dir)).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan


def test_columns_left_out_of_the_layout_are_stored_complete(spark, small_dir, scratch):
    raw = read_raw(spark, small_dir)
    filled = marts.filled_fact(raw)
    assert "id" not in filled.columns and "mcc" not in filled.columns
    stored = read_fact(spark, write_fact(filled, scratch, rows=filled.count()))
    assert stored.select("id").distinct().count() == stored.count()
    want = marts.transactions_fact(raw).drop("id")
    assert_same_rows(stored.drop("id").collect(), [tuple(r) for r in want.collect()])
