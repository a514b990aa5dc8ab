"""Merging the many small files that appends leave in a stored fact.

Streams and frequent loads append a part at a time, each with files for every month it touches.
Compaction merges the parts whose files are small and leaves those alone that are already large, so
its work follows what was appended since, not the size of the fact. The merged part replaces its
sources in one commit: a run that is stopped leaves the fact as it was, and rows appended meanwhile
stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux import schemas
from conflux.sources.sinks import FACT_PARTITION_BY, FACT_SORT_BY
from conflux.sources.versions import PART, commit, history, new_part, read_parts

FILE_BYTES = 256 << 20
#: One task sorts and writes each file, so files of short rows are bounded by their rows.
FILE_ROWS = 1_000_000


def _files(spark: SparkSession, folder: str, name: str, parts: list[str]) -> DataFrame:
    """One row per data file and month: its part, size and rows."""
    rows = read_parts(spark, folder, name, parts, schemas.TRANSACTIONS, (PART, "_metadata.file_path", "_metadata.file_size"))
    return rows.groupBy(*FACT_PARTITION_BY, PART, "file_path", "file_size").agg(F.count("*").alias("rows"))


def _by_month(files: DataFrame, count: str) -> DataFrame:
    return files.groupBy(*FACT_PARTITION_BY).agg(F.sum("rows").alias("row_count"), F.count("*").alias(count))


def _merge(spark: SparkSession, folder: str, name: str, parts: list[str], files: DataFrame) -> str:
    """Write the rows of ``parts`` as one, with as many files for each month as ``files`` says."""
    rows = read_parts(spark, folder, name, parts, schemas.TRANSACTIONS)
    same_month = [rows[c].eqNullSafe(files[c]) for c in FACT_PARTITION_BY]
    dealt = rows.join(F.broadcast(files), same_month).select(rows["*"], F.pmod(F.xxhash64("id"), "files").alias("__file"))
    path = new_part(folder, name)
    grouped = dealt.repartition(*FACT_PARTITION_BY, "__file").sortWithinPartitions(*FACT_PARTITION_BY, *FACT_SORT_BY).drop("__file")
    grouped.write.partitionBy(*FACT_PARTITION_BY).parquet(path)
    return path


def compact_fact(
    spark: SparkSession, folder: str, name: str = "transactions", file_bytes: int = FILE_BYTES, file_rows: int = FILE_ROWS
) -> DataFrame:
    """Merge small files of the fact ``name`` into ones of about ``file_bytes`` or ``file_rows``; every row stays as it is.

    Returns, per stored month, its rows and its data files before and after. Rows without a time are
    a month of their own. A second run finds nothing to merge.
    """
    parts = history(spark, folder).live.get(name, [])
    if not parts:
        return spark.createDataFrame([], "year int, month int, row_count long, files_before long, files_after long")
    files = _files(spark, folder, name, parts).persist()
    try:
        # One row per part or month from here on.
        full = F.greatest(F.col("file_size") / file_bytes, F.col("rows") / file_rows)
        sizes = files.groupBy(PART).agg(F.avg(full).alias("full")).where("full < 0.5")
        small = [r[PART] for r in sizes.collect()]
        needed = F.greatest(F.ceil(F.sum("file_size") / file_bytes), F.ceil(F.sum("rows") / file_rows))
        own = files.where(F.col(PART).isin(small)).groupBy(*FACT_PARTITION_BY).agg(F.count("*").alias("now"), needed.alias("needed"))
        wanted = own.select(*FACT_PARTITION_BY, "now", F.least("now", "needed").alias("files"))
        wanted = spark.createDataFrame(wanted.collect(), wanted.schema)
        before = _by_month(files, "files_before").drop("row_count")
        before = spark.createDataFrame(before.collect(), before.schema)
    finally:
        files.unpersist()
    if not wanted.where("files < now").isEmpty():
        commit(spark, folder, {name: _merge(spark, folder, name, small, wanted)}, {name: small})
    after = _by_month(_files(spark, folder, name, history(spark, folder).live[name]), "files_after")
    same_month = [after[c].eqNullSafe(before[c]) for c in FACT_PARTITION_BY]
    return after.join(F.broadcast(before), same_month).select(after["year"], after["month"], "row_count", "files_before", "files_after")
