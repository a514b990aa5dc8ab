"""Publishing results: views recomputed on read, replaced tables and the laid-out fact.

Marts are full rebuilds: each is written to a new place and replaces the build before it in one
step (:mod:`conflux.sources.versions`), so readers always find a whole table. Reports are small
Parquet folders named ``<folder>/<name>.parquet``, overwritten in place.

The fact is laid out for the lookups reports make: one directory per (year, month), so a
month filter reads one partition, and rows inside each file ordered by processor, merchant,
status and time, so Parquet min/max statistics skip row groups for the other keys. The
range shuffle before the write balances file sizes even when one merchant carries a large
share of a month, because the time column is part of the range key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux import schemas
from conflux.functions.frames import partition_count
from conflux.operators.conform import assign_ids, pad_to_schema
from conflux.sources import versions
from conflux.sources.tables import table_path

FACT_PARTITION_BY = ("year", "month")
FACT_SORT_BY = ("processor_id", "merchant_id", "status", "created_at")


def create_layers(spark: SparkSession, raw_folder: str, mart_folder: str) -> dict[str, str]:
    """Create every raw table and mart as an empty table with its declared schema.

    Returns the tables' folders keyed ``"raw.<name>"`` and ``"marts.<name>"``.
    Existing tables are left untouched, so this is safe to run before every load.
    """
    paths = {}
    layers = (("raw", raw_folder, schemas.RAW_SCHEMAS), ("marts", mart_folder, schemas.MART_SCHEMAS))
    for layer, folder, tables in layers:
        live, made = versions.history(spark, folder).live, {}
        for name, schema in tables.items():
            if name not in live:
                made[name] = versions.new_part(folder, name)
                spark.createDataFrame([], schema).write.parquet(made[name])
            paths[f"{layer}.{name}"] = f"{folder.rstrip('/')}/{name}"
        if made:
            versions.commit(spark, folder, made)
    return paths


def publish_view(df: DataFrame, name: str, random_id: str | None = None) -> DataFrame:
    """Expose ``df`` as a temporary view recomputed on every read, and return the view.

    With ``random_id``, that column is replaced by ``uuid()`` in a view defined by SQL text:
    such a view is analysed again on every read, so each read draws new ids (a view made
    straight from a DataFrame keeps the random seed it was analysed with).
    """
    spark = df.sparkSession
    if random_id is None:
        df.createOrReplaceTempView(name)
        return spark.table(name)
    rows = f"{name}__rows"
    df.createOrReplaceTempView(rows)
    cols = ", ".join(
        f"uuid() AS `{c}`" if c == random_id else "`" + c.replace("`", "``") + "`" for c in df.columns
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {cols} FROM `{rows}`")
    return spark.table(name)


def publish_table(df: DataFrame, folder: str, name: str) -> str:
    """Replace the table ``name`` in ``folder`` with ``df``; returns its path."""
    path = table_path(folder, name)
    df.write.mode("overwrite").parquet(path)
    return path


LAYOUT_RANGE = "range"
LAYOUT_REBALANCE = "rebalance"


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = FACT_PARTITION_BY,
    sort_by: tuple[str, ...] = FACT_SORT_BY,
    bloom_filter_columns: tuple[str, ...] = ("merchant_reference_number",),
    balance: str = LAYOUT_RANGE,
    rows: int = 0,
    complete: Callable[[DataFrame], DataFrame] = lambda laid_out: laid_out,
) -> str:
    """Replace ``path`` with ``df`` partitioned by ``partition_by`` and sorted by ``sort_by``.

    ``balance="range"`` range-partitions on all keys, so the files of one directory hold
    consecutive key ranges and a lookup by processor or merchant skips whole files; Spark
    samples the input once more to find the ranges. ``balance="rebalance"`` only groups
    rows by the partition columns and lets adaptive execution split large and merge small
    groups: no extra pass, but every file of a directory spans the whole key range (row
    groups are still sorted and skippable).

    NULL partition values get their own directory. Bloom filters on ``bloom_filter_columns``
    let point lookups of references skip row groups. ``rows``, if known, keeps the tasks of large
    tables small. ``complete`` adds columns once the rows are in place, so that they need not be moved.
    """
    keys = [*partition_by, *sort_by]
    if balance == LAYOUT_RANGE:
        grouped = df.repartitionByRange(*partition_count(df.sparkSession, rows), *[F.col(k).asc_nulls_first() for k in keys])
    elif balance == LAYOUT_REBALANCE:
        grouped = df.hint("rebalance", *partition_by)
    else:
        raise ValueError(f"balance must be 'range' or 'rebalance', not {balance!r}")
    writer = complete(grouped.sortWithinPartitions(*keys)).write.mode("overwrite").partitionBy(*partition_by)
    for column in bloom_filter_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
    return path


def complete_fact(rows: DataFrame) -> DataFrame:
    """All 45 columns of the fact: rows without an ``id`` get a random one, other absent columns are NULL."""
    return pad_to_schema(rows if "id" in rows.columns else assign_ids(rows), schemas.TRANSACTIONS)


def write_fact(fact: DataFrame, folder: str, name: str = "transactions", balance: str = LAYOUT_RANGE, rows: int = 0) -> str:
    """Write the fact as a new part of table ``name``, to be committed by the caller; returns its path.

    Absent columns are added as :func:`complete_fact` does.
    """
    return write_clustered(fact, versions.new_part(folder, name), balance=balance, rows=rows, complete=complete_fact)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its 45 columns in contract order (partition columns included)."""
    df = spark.read.schema(schemas.TRANSACTIONS).parquet(path)
    return df.select(*schemas.TRANSACTIONS.fieldNames())
