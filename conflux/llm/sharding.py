"""Uniform random order for tables that fit no single machine, written as shards.

A two-pass external shuffle: the first pass scatters the rows by a seeded hash into buckets
small enough for one task's memory; the second puts each bucket into random order with the
Fisher-Yates shuffle. The buckets one after the other are a uniformly random order of all
rows, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conflux.llm.storage import stored


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A uniformly random order of 0 to n - 1."""
    order, draws = list(range(n)), rng.integers(0, np.arange(1, n + 1)).tolist() if n else []
    for i in range(n - 1, 0, -1):
        j = draws[i]
        order[i], order[j] = order[j], order[i]
    return np.array(order, dtype=np.int64)


def write_shuffled(
    df: DataFrame, path: str, shards: int, key_cols: tuple[str, ...], size_col: str, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Write all rows in random order to ``path``, one folder per shard, and return the written table.

    The table has the columns of ``df`` and ``shard`` (0 to shards - 1) and ``slot`` (the place
    in the shard, gapless from 0); columns of these names are replaced. ``key_cols`` decide the
    place of a row together with ``seed``, so a run repeats exactly; rows that agree in all of
    them share a bucket, and they should therefore tell rows apart. ``size_col`` holds the bytes
    a row takes (NULL: none); buckets hold about ``bucket_bytes``. NULL keys are keys like any
    other. An empty table gives an empty result; with fewer rows than shards, some stay empty.
    """
    df = df.drop("shard", "slot")
    rows, size = df.agg(F.count("*"), F.sum(size_col)).first()
    buckets = max(1, -(-int(size or 0) // bucket_bytes))
    draw = [F.xxhash64(F.lit(seed + k), *key_cols) for k in range(2)]
    dealt = df.withColumns({"_bucket": F.pmod(draw[0], F.lit(buckets)), "_draw": draw[1]})
    # One row per bucket, so the running total over them stays small.
    counts = stored(dealt.groupBy("_bucket").agg(F.count("*").alias("n")), "bucket-sizes")
    before = F.coalesce(F.sum("n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_bucket", before.alias("_offset"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("_draw")
        number, offset = bucket["_bucket"][0].as_py(), bucket["_offset"][0].as_py()
        order = fisher_yates(len(bucket), np.random.default_rng([seed, number]))
        place = offset + np.arange(len(bucket))
        shard = ((place + 1) * shards - 1) // rows
        slot = place - shard * rows // shards
        out = bucket.drop_columns(["_bucket", "_draw", "_offset"]).take(pa.array(order))
        return out.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    schema = df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    placed = dealt.join(offsets, "_bucket").select(*df.columns, "_bucket", "_draw", "_offset").groupBy("_bucket").applyInArrow(shuffle, schema)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
