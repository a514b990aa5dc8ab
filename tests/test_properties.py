"""Properties of staging on generated feeds: row counts and amount sums are preserved when
merchant keys are unique, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conflux import schemas
from conflux.operators import marts, reports
from conflux.operators.conform import stage
from conflux.providers import ADYEN

KEYS = ["k1", "k2", "k3", "k4", None]
STATUSES = ["Authorised", "Refused", "Pending", "AUTHORISED", "Error", None]

rows = st.lists(
    st.tuples(
        st.sampled_from(KEYS),
        st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
        st.sampled_from(STATUSES),
    ),
    min_size=0,
    max_size=40,
)


def _frames(spark, scratch, feed_rows):
    # Made-up feed and registries for the property test.
    folder = os.path.join(scratch, uuid.uuid4().hex)
    feed = [
        (f"psp{i}", None, amount, "EUR", status, "card", "visa", None, None, "NL", key, None, None)
        for i, (key, amount, status) in enumerate(feed_rows)
    ]
    spark.createDataFrame(feed, schemas.RAW_SCHEMAS["adyen_transactions"]).write.parquet(f"{folder}/feed")
    processors = spark.createDataFrame(
        [("AAAA0000-0000-0000-0000-000000000001", "adyen", "Adyen", "production", True)], schemas.RAW_SCHEMAS["processors"]
    )
    merchants = spark.createDataFrame(
        [(f"m{i}", "aaaa0000-0000-0000-0000-000000000001", k, None, "L", "D", "NL", "active") for i, k in enumerate(KEYS[:3])],
        schemas.RAW_SCHEMAS["merchants"],
    )
    return spark.read.parquet(f"{folder}/feed"), processors, merchants


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed_rows=rows, partitions=st.integers(min_value=1, max_value=5))
def test_staging_preserves_rows_and_amounts(spark, scratch, feed_rows, partitions):
    feed, processors, merchants = _frames(spark, scratch, feed_rows)
    staged = stage(feed.repartition(partitions), processors, merchants, ADYEN)
    got = staged.select("amount", "merchant_id", "status").collect()
    assert len(got) == len(feed_rows)
    want_sum = sum(a for _, a, _ in feed_rows if a is not None)
    assert sum(r.amount for r in got if r.amount is not None) == want_sum
    assert sum(1 for r in got if r.merchant_id is None) == sum(1 for k, _, _ in feed_rows if k not in KEYS[:3])
    fact = marts.build_transactions([staged])
    summary = reports.processor_totals(marts.volumes_of_fact(fact), processors).collect()
    rolled = reports.processor_totals(
        marts.transactions_volumes({"adyen_transactions": feed, "processors": processors, "merchants": merchants},
                                   providers=[ADYEN]),
        processors,
    ).collect()
    assert [tuple(r) for r in rolled] == [tuple(r) for r in summary]
    if feed_rows:
        assert summary[0]["count"] == len(feed_rows)
        assert summary[0]["total"] == (want_sum if any(a is not None for _, a, _ in feed_rows) else None)
    else:
        assert summary == []


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed_rows=rows)
def test_rollup_before_join_equals_rollup_of_the_fact(spark, scratch, feed_rows):
    feed, processors, merchants = _frames(spark, scratch, feed_rows)
    # Made-up second account for k2, so that key multiplies its rows.
    extra = spark.createDataFrame(
        [("m9", "AAAA0000-0000-0000-0000-000000000001", "k2", None, "L", "D", "NL", "active")],
        schemas.RAW_SCHEMAS["merchants"],
    )
    raw = {"adyen_transactions": feed, "processors": processors, "merchants": merchants.unionByName(extra)}
    dims = ("status",)
    early = marts.transactions_volumes(raw, dims, providers=[ADYEN])
    late = marts.volumes_of_fact(marts.transactions_fact(raw, providers=[ADYEN]), dims)
    # Volume rows are additive: several raw keys may resolve to the same (NULL) merchant.
    keys = ["processor_id", "merchant_id", "status"]
    sums = [F.sum(c).alias(c) for c in ("rows", "amount_sum", "amount_count")]
    assert sorted((tuple(r) for r in early.groupBy(*keys).agg(*sums).collect()), key=repr) == sorted(
        (tuple(r) for r in late.groupBy(*keys).agg(*sums).collect()), key=repr
    )
