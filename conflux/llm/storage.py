"""Intermediate tables in the shared folder of the cluster.

Stored tables cut lineage, survive the loss of executors, and tell Catalyst their real
size, so that it broadcasts them only below the session's threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.session import new_work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int, limit: int = 32 << 20) -> DataFrame:
    """Ask for a broadcast only where the counted rows fit ``limit`` bytes; else leave the join to Catalyst."""
    return F.broadcast(df) if rows * row_bytes <= limit else df


def small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Return ``df``, and have its session send Python workers at most ``rows`` rows at a time.

    Whole texts are large: at Spark's default of 10,000 rows a batch, each task holds tens of MB
    of them several times over, in the executor and in its Python worker. The setting stays, as
    ``df`` runs later; a lower one is kept. It changes no result.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(key)) <= rows:
        df.sparkSession.conf.set(key, str(rows))
    return df
