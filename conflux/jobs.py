"""Runnable jobs: each takes a session and the folder holding the raw tables.

These are the entry points a scheduler calls. Each one reads the raw Parquet tables of
``raw_folder`` (one ``<name>.parquet`` per table), builds the plan it needs and returns the
result as a DataFrame. Jobs that store tables write under a fresh folder below the shared
checkpoint root (:func:`conflux.session.new_work_folder`) and return what they stored,
read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from conflux import providers, schemas
from conflux.operators import conform, contracts, deliveries, diagnostics, marts, reports
from conflux.operators.profile import profile
from conflux.plans import models, reporting
from conflux.providers import ProviderSpec
from conflux.session import checkpoint_root, new_work_folder
from conflux.sources import jdbc
from conflux.sources.sinks import publish_table, publish_view, read_fact
from conflux.sources.tables import read_deliveries, read_marts, read_raw, scan
from conflux.sources.versions import history

# Parameters of the lookup jobs.
LOOKUP_MONTH = (dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))
REFERENCE_MONTH = (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1))
FAILED_WEEK = (dt.datetime(2024, 11, 25), dt.datetime(2024, 12, 2))


def _fact(spark: SparkSession, raw_folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Raw tables and the lazy fact without ids; jobs that return ids assign them last."""
    raw = read_raw(spark, raw_folder)
    return raw, marts.transactions_fact(raw, id_mode=conform.ID_LATER)


def _volumes(spark: SparkSession, raw_folder: str, report: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Raw tables and the fact rolled up for ``report`` (aggregated before the merchant join)."""
    raw = read_raw(spark, raw_folder)
    return raw, marts.transactions_volumes(raw, reports.dimensions_of(report))


def _repeated_accounts(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    folder = new_work_folder(spark, "lookups")
    publish_table(conform.repeated_accounts(raw["merchants"]), folder, "repeated_accounts")
    return scan(spark, folder, "repeated_accounts")


def _plain_volumes(spark: SparkSession, raw_folder: str, report: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Raw tables and the fact rolled up for a ``report`` that names no merchant."""
    raw = read_raw(spark, raw_folder)
    return raw, marts.plain_volumes(raw, _repeated_accounts(spark, raw), reports.dimensions_of(report))


def processor_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per-processor volume report, busiest first: the headline report."""
    raw, volumes = _volumes(spark, raw_folder, "processor_summary")
    return reports.processor_summary(volumes, raw["processors"])


def processor_totals(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Transactions and summed amount per processor display name, in no particular order."""
    raw, volumes = _plain_volumes(spark, raw_folder, "processor_totals")
    return reports.processor_totals(volumes, raw["processors"])


def preview_transactions(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Any ten rows of the transactions fact, all 45 columns, for a quick look."""
    _, fact = _fact(spark, raw_folder)
    return conform.assign_ids(reports.preview(fact, 10))


def payment_method_mix(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count and amount per processor, payment method and network, spellings as delivered."""
    return reports.payment_method_mix(_plain_volumes(spark, raw_folder, "payment_method_mix")[1])


def customer_country_volume(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count, amount and number of processors used per customer country."""
    return reports.customer_country_volume(_plain_volumes(spark, raw_folder, "customer_country_volume")[1])


def status_by_processor(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count and amount per processor and conformed status, unmapped and missing statuses included."""
    return reports.status_by_processor(_plain_volumes(spark, raw_folder, "status_by_processor")[1])


def currency_totals_by_processor(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count and amount per processor and currency code as delivered, never converted."""
    return reports.currency_totals_by_processor(_plain_volumes(spark, raw_folder, "currency_totals_by_processor")[1])


def monthly_processor_volume(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count, amount and distinct merchant accounts per processor and calendar month."""
    return reports.monthly_processor_volume(_volumes(spark, raw_folder, "monthly_processor_volume")[1])


def daily_processor_volume(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count and amount per processor and calendar day of the transaction time."""
    return reports.daily_processor_volume(_plain_volumes(spark, raw_folder, "daily_processor_volume")[1])


def merchant_totals(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per merchant account: count, total and mean amount, first and last transaction time."""
    return reports.merchant_totals(_volumes(spark, raw_folder, "merchant_totals")[1])


def merchant_currency_volume(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count and amount per merchant account, month and currency, the input of statements."""
    return reports.merchant_currency_volume(_volumes(spark, raw_folder, "merchant_currency_volume")[1])


def top_merchants_by_processor(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The ten busiest merchant accounts of each processor, ranked by transaction count."""
    return reports.top_merchants_by_processor(_volumes(spark, raw_folder, "top_merchants_by_processor")[1], 10)


def volume_at_inactive_merchants(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Volume booked to merchant accounts that are not active; staging keeps them on purpose."""
    raw, volumes = _volumes(spark, raw_folder, "volume_at_inactive_merchants")
    return reports.volume_at_inactive_merchants(volumes, marts.merchants_dimension(raw))


def volume_at_inactive_processors(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Volume of processors flagged inactive or with unknown activity."""
    raw, volumes = _volumes(spark, raw_folder, "volume_at_inactive_processors")
    return reports.volume_at_inactive_processors(volumes, raw["processors"])


def business_totals_by_merchant_code(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Each business's transactions across its accounts at every processor, by merchant code."""
    raw, volumes = _volumes(spark, raw_folder, "business_totals_by_merchant_code")
    return reports.business_totals_by_merchant_code(volumes, marts.merchants_dimension(raw))


def merchant_accounts_by_business(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per merchant code: number of accounts and the processors holding them."""
    raw = read_raw(spark, raw_folder, ["processors", "merchants"])
    return reports.merchant_accounts_by_business(marts.merchants_dimension(raw), raw["processors"])


def approx_merchant_count_by_processor(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Exact transaction counts with a cheap estimate of distinct merchant accounts per processor."""
    raw, volumes = _volumes(spark, raw_folder, "approx_merchant_count_by_processor")
    return reports.approx_merchant_count_by_processor(volumes, raw["processors"])


def approx_amount_percentiles_by_processor(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile amounts per processor."""
    raw = read_raw(spark, raw_folder)
    rows = marts.fact_without_merchants(raw, _repeated_accounts(spark, raw))
    return reports.approx_amount_percentiles_by_processor(rows, raw["processors"])


def transactions_for_merchant_month(spark: SparkSession, raw_folder: str) -> DataFrame:
    """The busiest merchant account's transactions in June 2024."""
    raw, fact = _fact(spark, raw_folder)
    busiest = reports.busiest_merchant(marts.transactions_volumes(raw))
    return conform.assign_ids(reports.transactions_for_merchant_month(fact, *LOOKUP_MONTH, busiest))


def find_by_merchant_reference(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Look up the references of Checkout.com's March 2024 payments across the whole fact."""
    raw, fact = _fact(spark, raw_folder)
    checkout = raw["checkout_transactions"]
    march = checkout.where(reports.time_range(*REFERENCE_MONTH, column="processed_on"))
    return reports.find_by_merchant_reference(fact, march, "reference")


def transactions_by_status_and_week(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stripe's failed payments in the week starting 2024-11-25."""
    raw, fact = _fact(spark, raw_folder)
    found = reports.transactions_by_status_and_week(fact, raw["processors"], "stripe", "failed", *FAILED_WEEK)
    return conform.assign_ids(found)


# ---------------------------------------------------------------- staging and marts


def _stage_job(spark: SparkSession, raw_folder: str, spec: ProviderSpec) -> DataFrame:
    raw = read_raw(spark, raw_folder)
    staged = conform.stage(raw[spec.source_table], raw["processors"], raw["merchants"], spec, conform.ID_LATER)
    return publish_view(staged, f"stg_{spec.processor_name}_transactions", random_id="id")


def stage_stripe(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Stripe charges conformed to the 42-column schema, exposed as a view."""
    return _stage_job(spark, raw_folder, providers.STRIPE)


def stage_adyen(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Adyen payments conformed to the 42-column schema, exposed as a view."""
    return _stage_job(spark, raw_folder, providers.ADYEN)


def stage_rapyd(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rapyd payments conformed to the 42-column schema, exposed as a view."""
    return _stage_job(spark, raw_folder, providers.RAPYD)


def stage_checkout(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Checkout.com payments conformed to the 42-column schema, exposed as a view."""
    return _stage_job(spark, raw_folder, providers.CHECKOUT)


# A processor onboarded from a declared mapping: Rapyd-shaped exports delivered under the
# registry name novapay. Plain data, as it would arrive from a configuration file.
NOVAPAY_SPEC = {
    "processor_name": "novapay",
    "source_table": "rapyd_transactions",
    "columns": {
        "transaction_id": "transaction_id",
        "merchant_reference_number": "order_id",
        "status": "status",
        "amount": "amount",
        "currency": "currency",
        "payment_method_type": "payment_method_type",
        "network": "card_brand",
        "customer_country": "customer_country",
        "created_at": "created_at",
    },
    "merchant_key": "merchant_id",
    "status_map": {"success": "completed", "processing": "processing", "failed": "failed"},
    "unmapped_status": "keep",
}


def stage_custom_provider(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Conform a feed of a newly declared processor from its mapping given as data."""
    return _stage_job(spark, raw_folder, ProviderSpec.from_dict(NOVAPAY_SPEC))


def _mart_folder(spark: SparkSession, raw_folder: str, folder: str | None) -> str:
    """Where marts are published: always the same place for the same raw tables, so that each build replaces the last."""
    source = hashlib.sha256(raw_folder.rstrip("/").encode()).hexdigest()[:16]
    return folder or f"{checkpoint_root(spark).rstrip('/')}/conflux/marts-{source}"


def build_transactions_mart(spark: SparkSession, raw_folder: str, mart_folder: str | None = None) -> DataFrame:
    """Build and store the fact (replacing any previous build) and return it read back."""
    folder = _mart_folder(spark, raw_folder, mart_folder)
    path = models.build_transactions_mart(read_raw(spark, raw_folder), folder)
    return read_fact(spark, path)


def build_processors_mart(spark: SparkSession, raw_folder: str, mart_folder: str | None = None) -> DataFrame:
    """Build and store the 18-column processor dimension (replacing any previous build)."""
    folder = _mart_folder(spark, raw_folder, mart_folder)
    path = models.build_processors_mart(read_raw(spark, raw_folder, ["processors"]), folder)
    return spark.read.parquet(path)


def build_merchants_mart(spark: SparkSession, raw_folder: str, mart_folder: str | None = None) -> DataFrame:
    """Build and store the 25-column merchant dimension (replacing any previous build)."""
    folder = _mart_folder(spark, raw_folder, mart_folder)
    path = models.build_merchants_mart(read_raw(spark, raw_folder, ["merchants"]), folder)
    return spark.read.parquet(path)


def run_models(spark: SparkSession, raw_folder: str, mart_folder: str | None = None) -> DataFrame:
    """All staging models, then the three stored marts; returns the stored row counts."""
    folder = _mart_folder(spark, raw_folder, mart_folder)
    return models.run_models(spark, read_raw(spark, raw_folder), folder)


def layout_transactions(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Store the fact partitioned by (year, month) and sorted for lookups; return it read back."""
    folder = new_work_folder(spark, "layout")
    path = models.store_fact(read_raw(spark, raw_folder), folder)
    return read_fact(spark, path)


def apply_defaults(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Raw processor rows completed to the 18-column contract with declared defaults."""
    raw = read_raw(spark, raw_folder, ["processors"])
    return conform.apply_defaults(raw["processors"], schemas.PROCESSORS, schemas.PROCESSOR_DEFAULTS)


# ---------------------------------------------------------------- contract audits


def _dimensions(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"processors": marts.processors_dimension(raw), "merchants": marts.merchants_dimension(raw)}


def _marts_without_accounts(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The marts, with the fact's rows as often as it has them but no merchant looked up for each."""
    return _dimensions(raw) | {"transactions": marts.fact_without_merchants(raw, _repeated_accounts(spark, raw))}


def check_not_null(spark: SparkSession, raw_folder: str) -> DataFrame:
    """NULL counts in the columns the contract requires, over the three marts.

    Missing merchants are counted from the volumes per account, so no transaction is joined.
    """
    raw = read_raw(spark, raw_folder)
    own = {**schemas.REQUIRED_COLUMNS, "transactions": tuple(c for c in schemas.REQUIRED_COLUMNS["transactions"] if c != "merchant_id")}
    accounts = contracts.check_not_null({"transactions": marts.transactions_volumes(raw)}, {"transactions": ("merchant_id",)})
    return contracts.check_not_null(_marts_without_accounts(spark, raw), own).unionByName(accounts)


def check_primary_key(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Ids that are NULL or repeated in each mart."""
    tables = _marts_without_accounts(spark, read_raw(spark, raw_folder))
    return contracts.check_primary_key(tables | {"transactions": conform.assign_ids(tables["transactions"])})


def check_unique(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Repeated processor names and merchant codes."""
    return contracts.check_unique(_dimensions(read_raw(spark, raw_folder, ["processors", "merchants"])))


def check_natural_key(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Merchant accounts and transactions whose natural key repeats within one processor."""
    return contracts.check_natural_key(_marts_without_accounts(spark, read_raw(spark, raw_folder)))


def check_foreign_key(spark: SparkSession, raw_folder: str) -> DataFrame:
    """References to processors or merchant accounts that do not exist, found from the volumes per account."""
    raw = read_raw(spark, raw_folder)
    return contracts.check_foreign_key(_dimensions(raw) | {"transactions": marts.transactions_volumes(raw)})


def audit_marts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build and store the marts, then audit the stored tables in one report.

    Auditing the stored marts reads each fact column once from Parquet instead of re-running
    staging for every rule.
    """
    folder = new_work_folder(spark, "marts")
    models.run_models(spark, read_raw(spark, raw_folder), folder)
    return contracts.audit(read_marts(spark, folder))


def check_length(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Raw values over their declared length: trimmable (only spaces in excess) or rejected."""
    return contracts.check_length(read_raw(spark, raw_folder))


def check_mart_length(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Longest value and violations of every string column with a declared limit in the three marts."""
    raw = read_raw(spark, raw_folder)
    return contracts.check_mart_length({
        "processors": marts.processors_dimension(raw),
        "merchants": marts.merchants_dimension(raw),
        "transactions": marts.fact_without_merchants(raw, _repeated_accounts(spark, raw)),
    })


# ---------------------------------------------------------------- staging diagnostics


def unresolved_merchant_keys(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Raw merchant keys that resolve to no account of their processor, with row counts."""
    return diagnostics.unresolved_merchant_keys(read_raw(spark, raw_folder))


def unmapped_statuses(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Raw status words outside each processor's mapping, what they become and how often."""
    return diagnostics.unmapped_statuses(read_raw(spark, raw_folder))


def check_scalar_processor(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Whether each feed's processor name matches exactly one registry row."""
    return diagnostics.check_scalar_processor(read_raw(spark, raw_folder, ["processors"])["processors"])


def multiplied_by_duplicate_accounts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Merchant keys repeated within one processor and the fact rows they add."""
    return diagnostics.multiplied_by_duplicate_accounts(read_raw(spark, raw_folder))


# ---------------------------------------------------------------- connectors

def private_database_url() -> str:
    """An in-memory embedded database visible only inside this Spark process."""
    return f"jdbc:derby:memory:conflux_{uuid.uuid4().hex};create=true"


def jdbc_roundtrip(spark: SparkSession, raw_folder: str, url: str | None = None) -> DataFrame:
    """Copy the merchant registry into a database table and read it back in parallel ranges."""
    merchants = read_raw(spark, raw_folder, ["merchants"])["merchants"]
    if not url and not spark.sparkContext.master.startswith("local"):
        raise ValueError("pass the url of a database that all executors reach")
    target = url or private_database_url()
    jdbc.write_jdbc(merchants, target, "merchants", column_types="id VARCHAR(64)")
    splits = jdbc.hex_splits(max(2, spark.sparkContext.defaultParallelism))
    back = jdbc.read_jdbc_ranges(spark, target, "merchants", "id", splits)
    return back.select(*schemas.RAW_SCHEMAS["merchants"].fieldNames())


def duplicate_transaction_ids(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Per processor: repeated transaction ids, exact re-deliveries and status re-exports."""
    return diagnostics.duplicate_transaction_ids(read_raw(spark, raw_folder))


def publish_reports(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build the marts once, then refresh every report table from the stored marts."""
    root = new_work_folder(spark, "reports")
    models.run_models(spark, read_raw(spark, raw_folder), f"{root}/marts")
    return reporting.publish_reports(spark, f"{root}/marts", f"{root}/reports")


# ---------------------------------------------------------------- payments and stored marts


def latest_status_per_transaction(spark: SparkSession, raw_folder: str) -> DataFrame:
    """One row per payment with the status of its last delivery."""
    return deliveries.latest_status_per_transaction(read_deliveries(spark, raw_folder))


def status_transitions(spark: SparkSession, raw_folder: str) -> DataFrame:
    """How payments change status from one delivery to the next, per processor."""
    return deliveries.status_transitions(read_deliveries(spark, raw_folder))


def publish_valid_transactions(spark: SparkSession, raw_folder: str, mart_folder: str | None = None) -> DataFrame:
    """Build the fact, then store each payment once with its final status, and refused rows apart."""
    folder = _mart_folder(spark, raw_folder, mart_folder)
    fact = build_transactions_mart(spark, raw_folder, folder)
    processors = read_raw(spark, raw_folder, ["processors"])["processors"]
    return models.publish_valid_transactions(spark, fact, processors, read_deliveries(spark, raw_folder), folder)


def reconcile_feeds_with_fact(spark: SparkSession, raw_folder: str, mart_folder: str | None = None) -> DataFrame:
    """Compare the feeds with the fact as it is stored, by month; only where none is stored yet, it is built first."""
    folder = _mart_folder(spark, raw_folder, mart_folder)
    if "transactions" not in history(spark, folder).live:
        build_transactions_mart(spark, raw_folder, folder)
    return diagnostics.reconcile_feeds_with_fact(read_raw(spark, raw_folder), scan(spark, folder, "transactions", schemas.TRANSACTIONS))


# The volume summary as a user writes it against the published marts.
SUMMARY_TEXT = (
    "SELECT p.display_name, COUNT(*) AS count, SUM(t.amount) AS total "
    "FROM transactions t JOIN processors p ON t.processor_id = p.id GROUP BY p.display_name"
)


def query_marts_by_name(spark: SparkSession, raw_folder: str, text: str = SUMMARY_TEXT, mart_folder: str | None = None) -> DataFrame:
    """Publish the stored marts by name and run a user's SQL text in a session that did not build them.

    Marts are built only where some are not stored yet; later builds show under the same names.
    """
    folder = _mart_folder(spark, raw_folder, mart_folder)
    if not set(models.MART_NAMES) <= history(spark, folder).live.keys():
        models.run_models(spark, read_raw(spark, raw_folder), folder)
    models.publish_names(spark, folder)
    return spark.newSession().sql(text)


def profile_raw_tables(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Rows, NULLs, distinct values, commonest value and text lengths of every raw column."""
    return profile(read_raw(spark, raw_folder))
