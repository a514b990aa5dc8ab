"""What became of each payment over its deliveries.

Processors deliver a payment again when its status changes, and sometimes for no reason. The
order of arrival (``delivery_id``) decides which delivery is the last one, never the time that
the export names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.functions.columns import normalize_status
from conflux.functions.frames import gather
from conflux.providers import PROVIDERS, ProviderSpec

PAYMENT = ("processor", "transaction_id")


def conformed_status(providers: Iterable[ProviderSpec] = PROVIDERS) -> Column:
    """A delivery's status as staging conforms it; unchanged for processors without a feed."""
    status = F.col("status")
    for spec in providers:
        own = normalize_status("status", spec.status_map, spec.unmapped_status)
        status = F.when(F.col("processor") == spec.processor_name, own).otherwise(status)
    return status


def latest_status_per_transaction(deliveries: DataFrame) -> DataFrame:
    """One row per payment: status and export time of its last delivery, and all its deliveries counted.

    If the last delivery has no status, neither has the payment.
    """
    last = F.max_by(F.struct("status", "exported_at"), "delivery_id")
    # Hardly any payment repeats within a file, so nothing is gained by grouping before the shuffle.
    found = gather(deliveries, *PAYMENT).groupBy(*PAYMENT).agg(last.alias("last"), F.count("*").alias("delivery_count"))
    flat = found.select(*PAYMENT, "last.status", "last.exported_at", "delivery_count")
    return flat.withColumn("status", conformed_status())


def status_transitions(deliveries: DataFrame) -> DataFrame:
    """How often payments went from one status to another between two deliveries in a row.

    NULL is a status of its own. The deliveries are shuffled once, by payment.
    """
    arrivals = Window.partitionBy(*PAYMENT).orderBy("delivery_id")
    steps = deliveries.select(*PAYMENT, "delivery_id", conformed_status().alias("to_status")).select(
        *PAYMENT, "to_status",
        F.lag("to_status").over(arrivals).alias("from_status"),
        F.lag("delivery_id").over(arrivals).alias("before"),
    )
    changed = steps.where(F.col("before").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    per_payment = changed.groupBy(*PAYMENT, "from_status", "to_status").agg(F.count("*").alias("n"))
    return per_payment.groupBy("processor", "from_status", "to_status").agg(
        F.sum("n").alias("transition_count"), F.count("*").alias("transaction_count")
    )
