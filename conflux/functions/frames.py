"""Small DataFrame helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` by column name; duplicates are kept."""
    return reduce(DataFrame.unionByName, frames)


#: Rows of the fact that one task sorts, about a kilobyte each in memory.
ROWS_PER_TASK = 250_000


def partition_count(spark: SparkSession, rows: int) -> tuple[int, ...]:
    """First argument of a repartition of ``rows`` rows.

    Empty, which leaves the number to the session and adaptive execution, unless that would give
    tasks more than :data:`ROWS_PER_TASK` rows: a task's memory does not grow with the table.
    """
    needed = -(-rows // ROWS_PER_TASK)
    return (needed,) if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else ()


def gather(table: DataFrame, *keys: str) -> DataFrame:
    """The rows of a stored ``table``, those with equal ``keys`` in one partition."""
    return table.repartition(*partition_count(table.sparkSession, table.count()), *keys)


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table: its name under ``label`` and its ``row_count``."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), F.col("row_count").cast("bigint").alias("row_count")
        )
        for name, df in tables.items()
    )
