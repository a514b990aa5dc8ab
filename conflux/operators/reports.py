"""Reports over the transactions fact.

Most reports take *volumes*: the fact rolled up to (processor_id, merchant_id, dimensions)
with the measures ``rows``, ``amount_sum``, ``amount_count``, ``first_created_at`` and
``last_created_at``; volume rows are additive, and every report aggregates them again by
its own keys. Volumes come from the raw tables through
:func:`conflux.operators.marts.transactions_volumes`, which aggregates each feed before its
merchant lookup, or from a stored fact through :func:`conflux.operators.marts.volumes_of_fact`.
Every measure the reports need (counts, sums, means, first and last times, distinct
merchants and processors) adds up exactly from the rollup.

Totals add amounts across currencies and statuses, failed payments included: they measure
traffic, not revenue. Repeated rows count each time; NULL group values form their own group.

Scale notes: partial aggregation happens before every shuffle, so a hot key ships one row
per map task. Joins to the merchant dimension run on one row per merchant account. The
processor registry is broadcast when Catalyst's size estimate is under the broadcast
threshold. Lookups and percentiles read row-level fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conflux.functions.columns import uuid_key
from conflux.operators.conform import processor_id_of

# Number of hash buckets per processor used to pre-select top-k candidates.
TOP_K_BUCKETS = 64

# Rollup dimensions each report groups by (beyond processor and merchant account).
REPORT_DIMENSIONS: dict[str, tuple[str, ...]] = {
    "payment_method_mix": ("payment_method_type", "network"),
    "customer_country_volume": ("customer_country",),
    "status_by_processor": ("status",),
    "currency_totals_by_processor": ("currency",),
    "monthly_processor_volume": ("year", "month"),
    "daily_processor_volume": ("date",),
    "merchant_currency_volume": ("year", "month", "currency"),
}


def dimensions_of(report: str) -> tuple[str, ...]:
    return REPORT_DIMENSIONS.get(report, ())


def transaction_count() -> Column:
    return F.sum("rows").cast("bigint").alias("transaction_count")


def total_amount(name: str = "total_amount") -> Column:
    return F.sum("amount_sum").cast("bigint").alias(name)


def avg_amount() -> Column:
    return F.try_divide(F.sum("amount_sum"), F.sum("amount_count")).cast("double").alias("avg_amount")


def merchant_count() -> Column:
    return F.count_distinct("merchant_id").alias("merchant_count")


def _processor_lookup(processors: DataFrame) -> DataFrame:
    return processors.select(
        uuid_key("id").alias("__processor_key"),
        F.col("name").alias("__processor_name"),
        F.col("display_name").alias("__display_name"),
        F.col("is_active").alias("__is_active"),
    )


def with_processor(df: DataFrame, processors: DataFrame) -> DataFrame:
    """Inner join to the processor whose id equals ``processor_id`` ignoring case.

    Adds ``__processor_name``, ``__display_name`` and ``__is_active``.
    """
    lookup = _processor_lookup(processors)
    return df.join(lookup, df["processor_id"] == lookup["__processor_key"], "inner").drop("__processor_key")


def processor_summary(volumes: DataFrame, processors: DataFrame) -> DataFrame:
    """Per processor display name: count, total and mean amount, distinct merchants; busiest first."""
    joined = with_processor(volumes.select("processor_id", "merchant_id", "rows", "amount_sum", "amount_count"), processors)
    return (
        joined.groupBy(F.col("__display_name").alias("processor"))
        .agg(transaction_count(), total_amount(), avg_amount(), merchant_count())
        .orderBy(F.desc("transaction_count"), F.asc("processor"))
    )


def processor_totals(volumes: DataFrame, processors: DataFrame) -> DataFrame:
    """Per processor display name: number of transactions and summed amount (unordered)."""
    joined = with_processor(volumes.select("processor_id", "rows", "amount_sum"), processors)
    return joined.groupBy(F.col("__display_name").alias("display_name")).agg(
        F.sum("rows").cast("bigint").alias("count"), total_amount("total")
    )


def preview(txns: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` fact rows for a quick look."""
    return txns.limit(n)


def payment_method_mix(volumes: DataFrame) -> DataFrame:
    """Count and amount per processor, payment method and network, spellings as delivered."""
    return volumes.groupBy("processor_id", "payment_method_type", "network").agg(transaction_count(), total_amount())


def customer_country_volume(volumes: DataFrame) -> DataFrame:
    """Count, amount and number of processors used per customer country (case kept)."""
    return volumes.groupBy("customer_country").agg(
        transaction_count(), total_amount(), F.count_distinct("processor_id").alias("processor_count")
    )


def status_by_processor(volumes: DataFrame) -> DataFrame:
    """Count and amount per processor and conformed status, unmapped and NULL included."""
    return volumes.groupBy("processor_id", "status").agg(transaction_count(), total_amount())


def currency_totals_by_processor(volumes: DataFrame) -> DataFrame:
    """Count and amount per processor and currency code as delivered, never converted."""
    return volumes.groupBy("processor_id", "currency").agg(transaction_count(), total_amount())


def monthly_processor_volume(volumes: DataFrame) -> DataFrame:
    """Count, amount and distinct merchants per processor and calendar month."""
    return volumes.groupBy("processor_id", "year", "month").agg(transaction_count(), total_amount(), merchant_count())


def daily_processor_volume(volumes: DataFrame) -> DataFrame:
    """Count and amount per processor and calendar day of the zone-less ``created_at``."""
    return volumes.groupBy("processor_id", F.col("date").alias("day")).agg(transaction_count(), total_amount())


def merchant_totals(volumes: DataFrame) -> DataFrame:
    """Per merchant account: count, total and mean amount, first and last transaction time."""
    return volumes.groupBy("processor_id", "merchant_id").agg(
        transaction_count(),
        total_amount(),
        avg_amount(),
        F.min("first_created_at").alias("first_created_at"),
        F.max("last_created_at").alias("last_created_at"),
    )


def merchant_currency_volume(volumes: DataFrame) -> DataFrame:
    """Per merchant account, calendar month and currency code as delivered: count and amount.

    The figures a settlement or fee statement starts from; amounts are never converted, and
    rows without a merchant account form one group per processor.
    """
    return volumes.groupBy("processor_id", "merchant_id", "year", "month", "currency").agg(
        transaction_count(), total_amount()
    )


def _per_merchant(volumes: DataFrame) -> DataFrame:
    """Volumes reduced to one row per (processor_id, non-NULL merchant_id)."""
    return (
        volumes.where(F.col("merchant_id").isNotNull())
        .groupBy("processor_id", "merchant_id")
        .agg(
            F.sum("rows").cast("bigint").alias("__rows"),
            F.sum("amount_sum").cast("bigint").alias("__amount"),
        )
    )


def top_merchants_by_processor(volumes: DataFrame, k: int = 10, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The ``k`` busiest merchant accounts of each processor (ties: smaller merchant_id first).

    Ranking all merchants of a processor in one window would put a whole processor in one
    task. Instead each (processor, hash bucket of merchant) keeps its own top ``k``; the
    global top ``k`` of a processor is always among those candidates, so the final window
    ranks at most ``k * buckets`` rows per processor and the result is exact.
    """
    per_merchant = _per_merchant(volumes)
    order = [F.desc("__rows"), F.asc("merchant_id")]
    bucket = F.pmod(F.xxhash64("merchant_id"), F.lit(buckets))
    local = Window.partitionBy("processor_id", "__bucket").orderBy(*order)
    candidates = (
        per_merchant.withColumn("__bucket", bucket)
        .withColumn("__local_rank", F.row_number().over(local))
        .where(F.col("__local_rank") <= k)
    )
    final = Window.partitionBy("processor_id").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select(
            "processor_id",
            F.col("rank").cast("int").alias("rank"),
            "merchant_id",
            F.col("__rows").alias("transaction_count"),
            F.col("__amount").alias("total_amount"),
        )
    )


def busiest_merchant(volumes: DataFrame) -> Column:
    """Scalar: the merchant_id with the most fact rows (ties: smallest merchant_id)."""
    ranked = (
        volumes.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.sum("rows").alias("__rows"))
        .orderBy(F.desc("__rows"), F.asc("merchant_id"))
        .limit(1)
        .select("merchant_id")
    )
    return ranked.scalar()


def transactions_for_merchant_month(
    txns: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    merchant_id: str | Column,
) -> DataFrame:
    """One merchant account's fact rows with ``start <= created_at < end``.

    The time predicate reaches the scans, and on the stored fact also the (year, month)
    partition filter. Pass :func:`busiest_merchant` to look up the busiest account.
    """
    merchant = merchant_id if isinstance(merchant_id, Column) else F.lit(merchant_id)
    return txns.where(month_filter(start, end) & time_range(start, end) & (F.col("merchant_id") == merchant))


def time_range(start: dt.datetime, end: dt.datetime, column: str = "created_at") -> Column:
    """``start <= column < end`` on a zone-less timestamp."""
    c = F.col(column)
    # As text, so that no time zone comes in.
    low, high = (F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end))
    return (c >= low) & (c < high)


def month_filter(start: dt.datetime, end: dt.datetime) -> Column:
    """Predicate on the fact's (year, month) columns covering ``[start, end)``.

    On the stored fact these are partition columns, so the predicate limits the read to the
    months involved. It selects whole months: combine it with :func:`time_range`.
    """
    cond = F.lit(False)
    y, m = start.year, start.month
    while dt.datetime(y, m, 1) < end:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return cond


def find_by_merchant_reference(txns: DataFrame, references: DataFrame, column: str = "reference") -> DataFrame:
    """Fact rows whose merchant_reference_number equals one of ``references`` exactly."""
    lookup = (
        references.where(F.col(column).isNotNull())
        .select(F.col(column).alias("merchant_reference_number"))
        .distinct()
    )
    return txns.join(lookup, "merchant_reference_number", "left_semi").select(
        "merchant_reference_number", "processor_id", "transaction_id", "status", "amount", "created_at"
    )


def transactions_by_status_and_week(
    txns: DataFrame,
    processors: DataFrame,
    processor_name: str,
    status: str,
    start: dt.datetime,
    end: dt.datetime,
) -> DataFrame:
    """One processor's fact rows with one conformed status during ``[start, end)``."""
    processor = processor_id_of(processors, processor_name)
    return txns.where(
        month_filter(start, end)
        & time_range(start, end)
        & (F.col("processor_id") == processor)
        & (F.col("status") == F.lit(status))
    )


def volume_at_inactive_merchants(volumes: DataFrame, merchants: DataFrame) -> DataFrame:
    """Volume booked to merchant accounts whose status is not exactly ``active``."""
    per_merchant = _per_merchant(volumes)
    accounts = merchants.select(F.col("id").alias("merchant_id"), F.col("status").alias("merchant_status"))
    joined = per_merchant.join(accounts, "merchant_id", "inner").where(
        F.col("merchant_status").isNull() | (F.col("merchant_status") != F.lit("active"))
    )
    return joined.groupBy("processor_id", "merchant_status").agg(
        F.count_distinct("merchant_id").alias("merchant_count"),
        F.sum("__rows").alias("transaction_count"),
        F.sum("__amount").alias("total_amount"),
    )


def volume_at_inactive_processors(volumes: DataFrame, processors: DataFrame) -> DataFrame:
    """Volume of processors flagged inactive or with unknown activity, per processor name."""
    per_processor = volumes.groupBy("processor_id").agg(
        F.sum("rows").alias("__rows"), F.sum("amount_sum").alias("__amount")
    )
    joined = with_processor(per_processor, processors).where(
        F.col("__is_active").isNull() | ~F.col("__is_active")
    )
    return joined.groupBy(F.col("__processor_name").alias("processor"), F.col("__is_active").alias("is_active")).agg(
        F.sum("__rows").alias("transaction_count"), F.sum("__amount").alias("total_amount")
    )


def business_totals_by_merchant_code(volumes: DataFrame, merchants: DataFrame) -> DataFrame:
    """Each business's transactions across its accounts at every processor, by merchant code."""
    per_merchant = _per_merchant(volumes)
    accounts = merchants.where(F.col("merchant_code").isNotNull()).select(
        F.col("id").alias("merchant_id"), "merchant_code"
    )
    joined = per_merchant.join(accounts, "merchant_id", "inner")
    return joined.groupBy("merchant_code").agg(
        F.count_distinct("merchant_id").alias("account_count"),
        F.count_distinct("processor_id").alias("processor_count"),
        F.sum("__rows").alias("transaction_count"),
        F.sum("__amount").alias("total_amount"),
    )


def merchant_accounts_by_business(merchants: DataFrame, processors: DataFrame) -> DataFrame:
    """Per merchant code: number of accounts and the sorted names of their processors."""
    lookup = _processor_lookup(processors)
    accounts = merchants.where(F.col("merchant_code").isNotNull()).select(
        "merchant_code", uuid_key("processor_id").alias("__processor_key")
    )
    joined = accounts.join(lookup, "__processor_key", "left")
    names = F.array_sort(F.collect_set("__processor_name"))
    return (
        joined.groupBy("merchant_code")
        .agg(F.count(F.lit(1)).alias("account_count"), names.alias("processors"))
        .withColumn("processor_count", F.size("processors").cast("int"))
    )


def approx_merchant_count_by_processor(volumes: DataFrame, processors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact transaction count and a HyperLogLog estimate of distinct merchants per processor."""
    joined = with_processor(volumes.select("processor_id", "merchant_id", "rows"), processors)
    return joined.groupBy(F.col("__display_name").alias("processor")).agg(
        transaction_count(),
        F.approx_count_distinct("merchant_id", rsd).cast("bigint").alias("merchant_count_approx"),
    )


def approx_amount_percentiles_by_processor(
    txns: DataFrame, processors: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per processor display name.

    ``percentile_approx`` merges per-partition sketches, so no group is gathered in one
    place; its rank error is at most ``n / accuracy``.
    """
    joined = with_processor(txns.select("processor_id", "amount"), processors)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy(F.col("__display_name").alias("processor"))
        .agg(F.count("amount").alias("amount_count"), q.alias("__q"))
        .select(
            "processor",
            "amount_count",
            F.col("__q")[0].cast("bigint").alias("amount_p50"),
            F.col("__q")[1].cast("bigint").alias("amount_p90"),
            F.col("__q")[2].cast("bigint").alias("amount_p99"),
        )
    )
