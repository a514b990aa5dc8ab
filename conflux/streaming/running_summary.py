"""The processor summary as running totals, which each micro-batch changes by its own rows only.

Four tables of one folder change together, one commit for each micro-batch:

* ``merchant_volumes``: what each batch added per processor and merchant key as delivered;
* ``counted_merchants``: the accounts that have transactions, in slices by the hash of their id;
* ``running_totals``: counts and sums per processor;
* ``processor_summary``: the report, computed from them.

A batch is rolled up to its merchant keys. It then reads the slices that its accounts fall in, to tell
which accounts are new, and adds its sums to the totals. Earlier volumes are read again only after a
registry has changed, since merchants may then resolve differently; they are merged on that occasion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conflux.operators.conform import resolve_keys, rollup_keys, volume_measures
from conflux.operators.reports import with_processor
from conflux.sources.versions import commit, history, new_part, read_parts, write_part

#: Slices of the counted accounts, and the number of their parts at which they are merged.
SLICES, MERGE_AT = 64, 16
_COUNTED = "processor string, merchant_id string, slice int"
_SUMS = ("rows", "amount_sum", "amount_count", "merchants")


def registry_state(processors: DataFrame, merchants: DataFrame) -> str:
    """A fingerprint of everything in the registries that the summary depends on; row order doesn't matter."""

    def of(df: DataFrame, *columns: str) -> str:
        row_hash = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")
        return ":".join(map(str, df.agg(F.count("*"), F.sum(row_hash)).first()))

    return f"{of(processors, 'id', 'display_name')}/{of(merchants, 'id', 'processor_id', 'external_merchant_id')}"


def _accounts(volumes: DataFrame, processors: DataFrame, merchants: DataFrame) -> DataFrame:
    """Volumes per processor name and merchant account, with the slice of the account."""
    resolved = with_processor(resolve_keys(volumes, merchants), processors)
    summed = resolved.groupBy(F.col("__display_name").alias("processor"), "merchant_id").agg(*(F.sum(c).alias(c) for c in _SUMS[:3]))
    return summed.withColumn("slice", F.pmod(F.xxhash64("merchant_id"), F.lit(SLICES)).cast("int"))


def _marked(accounts: DataFrame, counted: DataFrame) -> DataFrame:
    """Accounts with ``merchants``: 1 for each one not counted before, else 0."""
    known = counted.select(F.col("processor").alias("__processor"), F.col("merchant_id").alias("__merchant"))
    same = (F.col("merchant_id") == F.col("__merchant")) & F.col("processor").eqNullSafe(F.col("__processor"))
    new = F.col("merchant_id").isNotNull() & F.col("__merchant").isNull()
    return accounts.join(known, same, "left").select(*accounts.columns, new.cast("long").alias("merchants"))


def add_batch(keyed: DataFrame, processors: DataFrame, merchants: DataFrame, folder: str, registry: str, label: str) -> bool:
    """Add a batch of conformed rows to the summary in ``folder``.

    ``registry`` is the :func:`registry_state` of both registries. A second batch with the same
    ``label`` changes nothing and returns False, so a batch repeated after a crash counts once.
    """
    spark = keyed.sparkSession
    before = history(spark, folder)
    if label in before.labels:
        return False
    live = {name: before.live.get(name, []) for name in ("merchant_volumes", "counted_merchants", "running_totals", "processor_summary")}
    dropped = {name: live[name] for name in ("running_totals", "processor_summary")}
    added = {"merchant_volumes": write_part(rollup_keys(keyed, measures=volume_measures()[:3]), folder, "merchant_volumes")}
    volumes = spark.read.parquet(added["merchant_volumes"])
    totals = read_parts(spark, folder, "running_totals", live["running_totals"]) if live["running_totals"] else None
    if totals is not None and totals.where(F.col("registry") != registry).isEmpty():
        counted = read_parts(spark, folder, "counted_merchants", live["counted_merchants"], spark.createDataFrame([], _COUNTED).schema)
    else:
        if live["merchant_volumes"]:
            volumes = volumes.unionByName(read_parts(spark, folder, "merchant_volumes", live["merchant_volumes"]))
            keys = [c for c in volumes.columns if c not in _SUMS]
            merged = volumes.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in _SUMS[:3]))
            added["merchant_volumes"] = write_part(merged, folder, "merchant_volumes")
            volumes = spark.read.parquet(added["merchant_volumes"])
        dropped |= {name: live[name] for name in ("merchant_volumes", "counted_merchants")}
        totals, counted = None, spark.createDataFrame([], _COUNTED)

    accounts = _accounts(volumes, processors, merchants).persist()
    try:
        slices = [r.slice for r in accounts.select("slice").distinct().collect()]
        marked = _marked(accounts, counted.where(F.col("slice").isin(slices)))
        new = marked.where("merchants = 1").select("processor", "merchant_id", "slice")
        if len(live["counted_merchants"]) >= MERGE_AT and "counted_merchants" not in dropped:
            new, dropped["counted_merchants"] = new.unionByName(counted), live["counted_merchants"]
        added["counted_merchants"] = new_part(folder, "counted_merchants")
        new.repartition("slice").write.partitionBy("slice").parquet(added["counted_merchants"])
        sums = marked.select("processor", *_SUMS)
        if totals is not None:
            sums = sums.unionByName(totals.select("processor", *_SUMS))
        now = sums.groupBy("processor").agg(*(F.sum(c).alias(c) for c in _SUMS)).withColumn("registry", F.lit(registry))
        # One row per processor.
        added["running_totals"] = write_part(now.coalesce(1), folder, "running_totals")
    finally:
        accounts.unpersist()
    added["processor_summary"] = write_part(_summary(spark.read.parquet(added["running_totals"])), folder, "processor_summary")
    return commit(spark, folder, added, dropped, label=label)


def _summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        "processor",
        F.col("rows").cast("bigint").alias("transaction_count"),
        F.col("amount_sum").cast("bigint").alias("total_amount"),
        F.try_divide("amount_sum", "amount_count").cast("double").alias("avg_amount"),
        F.col("merchants").alias("merchant_count"),
    )
