"""Refreshing every report table from one build of the marts.

The stored fact is read once and rolled up into a volumes table at the finest grain any
report needs: (processor, merchant account, day, month, year, status, currency, payment
method, network, customer country) with row counts, amount sums and counts, and first and
last times. Every report adds up from that table exactly, so the reports read a table that
is far smaller than the fact. Independent report tables are written side by side.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from conflux.functions.frames import row_counts
from conflux.operators import reports
from conflux.operators.marts import volumes_of_fact
from conflux.plans.parallel import run_all
from conflux.sources.sinks import publish_table
from conflux.sources.tables import read_marts, scan

Marts = Mapping[str, DataFrame]

# The grain of the volumes table: every dimension some report groups by.
VOLUME_GRAIN = (
    "date", "year", "month", "status", "currency", "payment_method_type", "network", "customer_country",
)


def build_volumes(fact: DataFrame, folder: str) -> str:
    """Store the fact rolled up to :data:`VOLUME_GRAIN` as ``transaction_volumes``."""
    return publish_table(volumes_of_fact(fact, VOLUME_GRAIN), folder, "transaction_volumes")


def _volumes(m: Marts, report: str) -> DataFrame:
    """The stored volumes, or (without them) the fact rolled up for ``report``."""
    if "volumes" in m:
        return m["volumes"]
    return volumes_of_fact(m["transactions"], reports.dimensions_of(report))


REPORTS: dict[str, Callable[[Marts], DataFrame]] = {
    "processor_summary": lambda m: reports.processor_summary(_volumes(m, "processor_summary"), m["processors"]),
    "processor_totals": lambda m: reports.processor_totals(_volumes(m, "processor_totals"), m["processors"]),
    "payment_method_mix": lambda m: reports.payment_method_mix(_volumes(m, "payment_method_mix")),
    "customer_country_volume": lambda m: reports.customer_country_volume(_volumes(m, "customer_country_volume")),
    "status_by_processor": lambda m: reports.status_by_processor(_volumes(m, "status_by_processor")),
    "currency_totals_by_processor": lambda m: reports.currency_totals_by_processor(
        _volumes(m, "currency_totals_by_processor")
    ),
    "monthly_processor_volume": lambda m: reports.monthly_processor_volume(_volumes(m, "monthly_processor_volume")),
    "daily_processor_volume": lambda m: reports.daily_processor_volume(_volumes(m, "daily_processor_volume")),
    "merchant_totals": lambda m: reports.merchant_totals(_volumes(m, "merchant_totals")),
    "merchant_currency_volume": lambda m: reports.merchant_currency_volume(_volumes(m, "merchant_currency_volume")),
    "top_merchants_by_processor": lambda m: reports.top_merchants_by_processor(_volumes(m, "top_merchants_by_processor")),
    "volume_at_inactive_merchants": lambda m: reports.volume_at_inactive_merchants(
        _volumes(m, "volume_at_inactive_merchants"), m["merchants"]
    ),
    "volume_at_inactive_processors": lambda m: reports.volume_at_inactive_processors(
        _volumes(m, "volume_at_inactive_processors"), m["processors"]
    ),
    "business_totals_by_merchant_code": lambda m: reports.business_totals_by_merchant_code(
        _volumes(m, "business_totals_by_merchant_code"), m["merchants"]
    ),
    "merchant_accounts_by_business": lambda m: reports.merchant_accounts_by_business(m["merchants"], m["processors"]),
}


def publish_reports(
    spark: SparkSession,
    marts_folder: str,
    reports_folder: str,
    names: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write each report over the stored marts to ``reports_folder``; returns row counts.

    The volumes table is rebuilt first (in ``reports_folder``) and every report reads it.
    """
    stored = read_marts(spark, marts_folder)
    build_volumes(stored["transactions"], reports_folder)
    stored["volumes"] = scan(spark, reports_folder, "transaction_volumes")
    chosen = names or tuple(REPORTS)
    run_all({name: (lambda n=name: publish_table(REPORTS[n](stored), reports_folder, n)) for name in chosen})
    return row_counts({name: scan(spark, reports_folder, name) for name in chosen}, label="report")
