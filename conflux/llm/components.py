"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns a, b), component being the smallest node reached.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. The number of rounds grows with the
    logarithm of the longest path, and each round is joins and grouped minima over edges,
    which map-side combining keeps even for a node with very many neighbours. Edges with a
    NULL end or equal ends are ignored; an empty table gives an empty result.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.where("a <> b").select(larger, smaller).distinct(), "edges")
    state = _state(now)
    while True:
        now = stored(_to_smaller(_to_larger(now)), "edges")
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    passed = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
