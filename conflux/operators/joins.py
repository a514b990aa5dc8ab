"""Join helpers that keep large joins safe at scale.

Two hazards matter for the payment feeds:

* dimension tables are small today but a registry can grow, so it is broadcast only while it is
  small: by Catalyst when its size estimate from file statistics is under
  ``spark.sql.autoBroadcastJoinThreshold``, and in builds of the whole fact by its counted rows
  (:func:`broadcast_if_few`), which spares the shuffle of every transaction for a registry of
  some tens of MB; beyond the bound the join stays a shuffle join;
* merchant keys are heavily skewed: a NULL key or one hot account can hold a large share of
  a feed. NULL keys can never match, so they are spread over many shuffle partitions
  instead of landing on one; a hot non-NULL key is split by adaptive skew-join handling
  (enabled in :func:`conflux.session.recommended_conf`), which replicates only the few
  matching merchant rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows of a registry that a build sends to every executor; as a hash table, some 150 bytes each.
FEW_ROWS = 1_000_000


def broadcast_if_few(table: DataFrame, rows: int = FEW_ROWS) -> DataFrame:
    """Ask for a broadcast of a stored ``table`` where it has at most ``rows`` rows; else leave its joins to Catalyst."""
    return F.broadcast(table) if table.count() <= rows else table


def spread_null_key(key: Column, spread_by: Column) -> Column:
    """A join key that equals ``key`` when it is set, and otherwise a value derived from
    ``spread_by`` (any column with many distinct values).

    Rows whose key is NULL cannot match anything in an equi-join, but Spark would still
    hash them all to one shuffle partition. Replacing the NULL with a per-row value spreads
    them; callers must also require the original key to be non-NULL in the join condition
    so the placeholder can never match. The expression is deterministic, so filters above
    the join still push down to the scans.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), spread_by.cast("string")))


def left_join_on_key(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Left equi-join ``left.left_key = right.right_key`` that keeps every left row.

    Left rows with a NULL key get NULLs for the right columns; they are spread over the
    shuffle by ``spread_by`` (a left column with many distinct values). Right columns must
    not clash with left column names. The key columns are compared exactly.
    """
    spread = "__join_key"
    keyed = left.withColumn(spread, spread_null_key(F.col(left_key), F.col(spread_by or left_key)))
    cond = (keyed[spread] == right[right_key]) & keyed[left_key].isNotNull()
    return keyed.join(right, cond, "left").drop(spread)
