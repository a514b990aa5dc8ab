"""Accepting fact rows into the declared transactions table, one per payment.

The fact keeps every delivered row. The declared table allows each payment once and only
complete values, so each row is judged, and the refused ones go to a quarantine table with the
rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conflux import schemas
from conflux.functions.columns import uuid_key
from conflux.functions.frames import gather
from conflux.operators.contracts import fit_to_length

RULE = "broken_rule"
NEEDED = ("merchant_id", "status", "amount", "currency", "created_at")


def judge_transactions(fact: DataFrame, processors: DataFrame, latest: DataFrame) -> DataFrame:
    """The fact's different rows with ``broken_rule``: the first rule a row breaks, or NULL.

    Text first loses spaces beyond its limit; rows that are then equal in all but ``id`` count as
    one, with the smallest id. Rules, in order: ``missing <column>``; ``length <column>``;
    ``outdated status`` (not that of the payment's last delivery in ``latest``); ``repeated
    payment`` (several rows of a payment passed so far, so none is accepted).
    """
    limits = schemas.MART_LENGTH_LIMITS["transactions"]
    columns = schemas.STAGED_TRANSACTIONS.fieldNames()
    # One shuffle and one sort, by payment first, serve the grouping, the join and the window.
    payment = ["processor_id", "transaction_id"]
    fitted = gather(fact.select(*[fit_to_length(c, limits[c]).alias(c) if c in limits else F.col(c) for c in columns]), *payment)
    rows = fitted.groupBy(*payment, *[c for c in columns if c not in ("id", *payment)]).agg(F.min("id").alias("id"))

    names = processors.select(F.col("name").alias("processor"), uuid_key("id").alias("processor_id"))
    last = latest.join(names, "processor").select(
        "processor_id", "transaction_id", fit_to_length("status", limits["status"]).alias("last_status"), F.lit(True).alias("delivered")
    )
    outdated = F.col("delivered") & ~F.col("status").eqNullSafe(F.col("last_status"))
    rules = [(F.col(c).isNull(), f"missing {c}") for c in NEEDED]
    rules += [(F.char_length(c) > n, f"length {c}") for c, n in limits.items()]
    rules += [(outdated, "outdated status")]
    own = F.coalesce(*[F.when(broken, F.lit(rule)) for broken, rule in rules])
    judged = rows.join(last, payment, "left").withColumn(RULE, own)

    passed = F.count_if(F.col(RULE).isNull()).over(Window.partitionBy(*payment))
    repeated = F.when(F.col("passed") > 1, F.lit("repeated payment"))
    return judged.withColumn("passed", passed).select(*columns, F.coalesce(RULE, repeated).alias(RULE))
