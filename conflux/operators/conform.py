"""Staging: conform processor exports and registries to the contract schemas.

A staged feed has one row per export row and per merchant account of that processor whose
external key equals the row's merchant key, so nothing is deduplicated and a key repeated
within one processor multiplies its rows. The processor is found by exact name in the
registry: no match gives no rows, several matches fail the job (an uncorrelated scalar
subquery, evaluated once). Merchant lookups read the raw registries and ignore activity
flags and account status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from conflux import schemas
from conflux.functions.columns import (
    build_time,
    json_text,
    normalize_status,
    random_id,
    stable_id,
    uuid_key,
    widen_amount,
)
from conflux.operators.contracts import fit_to_length
from conflux.operators.joins import left_join_on_key
from conflux.providers import ProviderSpec

ID_RANDOM = "random"
ID_STABLE = "stable"
ID_LATER = "later"
MERCHANT_KEY = "__merchant_key"


def select_processor(processors: DataFrame, name: str) -> DataFrame:
    """Registry rows named exactly ``name``, as ``processor_id`` (lower-case UUID text)."""
    return processors.where(F.col("name") == F.lit(name)).select(
        uuid_key("id").alias("processor_id")
    )


def processor_id_of(processors: DataFrame, name: str) -> Column:
    """The processor id as a scalar: NULL when no row has the name, an error when several do."""
    return select_processor(processors, name).scalar()


def scope_merchants(merchants: DataFrame, processor_id: Column) -> DataFrame:
    """Merchant accounts of one processor: ``external_merchant_id`` and ``merchant_id``.

    Processor UUIDs are compared ignoring case; a NULL or unknown ``processor_id`` never
    matches.
    """
    return merchants.where(uuid_key("processor_id") == processor_id).select(
        F.col("external_merchant_id"), uuid_key("id").alias("merchant_id")
    )


def conform_columns(raw: DataFrame, spec: ProviderSpec) -> list[Column]:
    """The provider's fields renamed to conformed names, with the conformed values.

    Returns the mapped conformed columns plus the raw merchant key (``__merchant_key``);
    every other raw column is dropped.
    """
    ref_raw = F.col(spec.raw_column("merchant_reference_number"))
    reference = json_text(ref_raw, spec.reference_json_key) if spec.reference_json_key else ref_raw
    return [
        F.col(spec.raw_column("transaction_id")).alias("transaction_id"),
        reference.alias("merchant_reference_number"),
        F.lit("payment").alias("transaction_type"),
        normalize_status(spec.raw_column("status"), spec.status_map, spec.unmapped_status).alias("status"),
        widen_amount(spec.raw_column("amount")).alias("amount"),
        fit_to_length(spec.raw_column("currency"), 3).alias("currency"),
        F.col(spec.raw_column("payment_method_type")).alias("payment_method_type"),
        F.col(spec.raw_column("network")).alias("network"),
        F.col(spec.raw_column("customer_country")).alias("customer_country"),
        F.col(spec.raw_column("created_at")).cast("timestamp_ntz").alias("created_at"),
        F.col(spec.merchant_key).alias(MERCHANT_KEY),
    ]


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def padded_exprs(present: set[str], schema: StructType, values: dict[str, str] | None = None) -> list[str]:
    """SQL select expressions for ``schema`` in order: from ``values``, else the present
    column cast to its type, else a typed NULL.

    Built as SQL text and passed in one ``selectExpr`` call, which keeps the many NULL
    columns of the contract cheap to plan.
    """
    values = values or {}
    exprs = []
    for f in schema.fields:
        sql_type = f.dataType.simpleString()
        if f.name in values:
            source = values[f.name]
        elif f.name in present:
            source = _ident(f.name)
        else:
            source = "NULL"
        exprs.append(f"CAST({source} AS {sql_type}) AS {_ident(f.name)}")
    return exprs


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order; absent ones become typed NULLs."""
    return df.selectExpr(*padded_exprs(set(df.columns), schema))


def stage(
    raw: DataFrame,
    processors: DataFrame,
    merchants: DataFrame,
    spec: ProviderSpec,
    id_mode: str = ID_RANDOM,
    padded: bool = True,
) -> DataFrame:
    """Conform one processor export to the 42-column staged transaction schema.

    ``id_mode``: ``"random"`` gives each row a fresh UUID, ``"stable"`` derives it from the
    natural key, ``"later"`` leaves it NULL for :func:`assign_ids` to fill after filtering
    (random ids are non-deterministic, and Spark does not push filters below them). Unless
    ``padded``, columns that would be all NULL are left out.
    """
    if id_mode not in (ID_RANDOM, ID_STABLE, ID_LATER):
        raise ValueError(f"id_mode must be 'random', 'stable' or 'later', not {id_mode!r}")
    processor_id = processor_id_of(processors, spec.processor_name)
    feed = keyed_feed(raw, processors, spec)
    scoped = scope_merchants(merchants, processor_id)
    # NULL merchant keys are spread over the join shuffle by amount: many distinct values, a
    # deterministic expression (filters above still push down) and a column the fact reads.
    joined = left_join_on_key(feed, scoped, MERCHANT_KEY, "external_merchant_id", spread_by="amount")
    present = set(feed.columns) | {"merchant_id"}
    if id_mode == ID_RANDOM:
        joined = joined.withColumn("id", random_id())
        present.add("id")
    elif id_mode == ID_STABLE:
        joined = joined.withColumn("id", stable_id("processor_id", "transaction_id"))
        present.add("id")
    contract = schemas.STAGED_TRANSACTIONS
    return joined.selectExpr(*padded_exprs(present, contract if padded else StructType([f for f in contract if f.name in present])))


# Measures of a volume rollup: fact rows, amount sum and count, first and last time.
VOLUME_MEASURES = ("rows", "amount_sum", "amount_count", "first_created_at", "last_created_at")


def dimension_columns(dims: tuple[str, ...]) -> list[Column]:
    """Grouping columns of a rollup: conformed columns, or ``year``, ``month`` and ``date``
    derived from the zone-less ``created_at``."""
    derived = {
        "year": F.year("created_at").cast("int"),
        "month": F.month("created_at").cast("int"),
        "date": F.to_date("created_at"),
    }
    return [derived.get(d, F.col(d)).alias(d) for d in dims]


def volume_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    ]


def keyed_feed(raw: DataFrame, processors: DataFrame, spec: ProviderSpec) -> DataFrame:
    """Conformed feed columns with ``processor_id`` and the raw merchant key, before any
    merchant lookup; rows of a processor missing from the registry are dropped."""
    processor_id = processor_id_of(processors, spec.processor_name)
    return raw.select(*conform_columns(raw, spec), processor_id.alias("processor_id")).where(
        F.col("processor_id").isNotNull()
    )


def rollup_keys(keyed: DataFrame, dims: tuple[str, ...] = (), measures: list[Column] | None = None) -> DataFrame:
    """Roll a keyed feed up to (processor_id, raw merchant key, *dims)."""
    return keyed.groupBy("processor_id", MERCHANT_KEY, *dimension_columns(dims)).agg(*(measures or volume_measures()))


def resolve_keys(rolled: DataFrame, merchants: DataFrame) -> DataFrame:
    """Replace the raw merchant key of a rollup by the merchant account(s) it resolves to.

    One left join on (processor, key) serves every processor at once: a key matching
    several accounts of its processor repeats the row once per account, an unknown or
    NULL key keeps it with a NULL ``merchant_id``. UUIDs compare ignoring case.
    """
    accounts = merchants.select(
        uuid_key("processor_id").alias("__account_processor"),
        F.col("external_merchant_id").alias("__account_key"),
        uuid_key("id").alias("merchant_id"),
    )
    cond = (rolled["processor_id"] == accounts["__account_processor"]) & (
        rolled[MERCHANT_KEY] == accounts["__account_key"]
    )
    joined = rolled.join(accounts, cond, "left")
    keep = [c for c in rolled.columns if c != MERCHANT_KEY]
    return joined.select("processor_id", "merchant_id", *[c for c in keep if c != "processor_id"])


def repeated_accounts(merchants: DataFrame) -> DataFrame:
    """Merchant keys that several accounts of one processor carry, with the number of accounts.

    Store this table before joining it: it is tiny next to the registry, and Catalyst then
    knows its size.
    """
    keys = merchants.select(uuid_key("processor_id").alias("__account_processor"), F.col("external_merchant_id").alias("__account_key"))
    counted = keys.where("__account_processor IS NOT NULL AND __account_key IS NOT NULL").groupBy(*keys.columns)
    return counted.agg(F.count("*").alias("__accounts")).where("__accounts > 1")


def repeat_by_accounts(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of a keyed feed as often as the fact has them, without looking up any account."""
    cond = (keyed["processor_id"] == repeated["__account_processor"]) & (keyed[MERCHANT_KEY] == repeated["__account_key"])
    copies = F.explode(F.array_repeat(F.lit(True), F.coalesce("__accounts", F.lit(1)).cast("int")))
    return keyed.join(repeated, cond, "left").select(*[keyed[c] for c in keyed.columns], copies.alias("__copy")).drop("__copy")


def weighted_volumes(keyed: DataFrame, repeated: DataFrame, dims: tuple[str, ...] = ()) -> DataFrame:
    """A keyed feed rolled up to (processor_id, *dims), for reports that name no merchant.

    A transaction counts once per account that its key matches, so each row is weighted by
    that number instead of being joined to the accounts.
    """
    cond = (keyed["processor_id"] == repeated["__account_processor"]) & (keyed[MERCHANT_KEY] == repeated["__account_key"])
    times = F.coalesce("__accounts", F.lit(1))
    amount = F.col("amount")
    return keyed.join(repeated, cond, "left").groupBy("processor_id", *dimension_columns(dims)).agg(
        F.sum(times).alias("rows"), F.sum(amount * times).alias("amount_sum"), F.sum(F.when(amount.isNotNull(), times)).alias("amount_count")
    )


def assign_ids(df: DataFrame) -> DataFrame:
    """Give every row a fresh random UUID ``id``, keeping the column order."""
    return df.withColumn("id", random_id())


def apply_defaults(
    df: DataFrame,
    contract: StructType,
    defaults: dict[str, object],
    as_of: dt.datetime | None = None,
    uuid_columns: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Complete rows to ``contract``: present columns keep their values (NULLs included),
    omitted columns take their declared default, and omitted columns without one are NULL.

    A default never replaces a NULL of a present column. ``"now"`` stands for the build time,
    one value shared by every row and column, and ``"uuid"`` for a new random id per row.
    UUID columns are stored lower-case.
    """
    present = set(df.columns)
    now = build_time(as_of)
    cols = []
    for f in contract.fields:
        if f.name in present:
            value = uuid_key(f.name) if f.name in uuid_columns else F.col(f.name)
        elif f.name in defaults:
            default = defaults[f.name]
            value = {"now": now, "uuid": random_id()}.get(default, F.lit(default))
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stage_processors(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Widen the processor registry to the 18-column dimension.

    Capability flags get their declared defaults, audit times the build time; ``is_active``
    is carried as delivered, NULL included.
    """
    return apply_defaults(raw, schemas.PROCESSORS, schemas.PROCESSOR_DEFAULTS, as_of)


def complete_merchants(accounts: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Accounts to add to the registry, completed to the 25-column merchant contract.

    Accounts delivered without an ``id`` get a new random one; delivered ids stay.
    """
    return apply_defaults(accounts, schemas.MERCHANTS, schemas.MERCHANT_DEFAULTS, as_of, ("id", "processor_id"))


def stage_merchants(raw: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Widen the merchant registry to the 25-column dimension.

    Every account is kept whatever its processor or status; ``activated_at``, ``created_at``
    and ``updated_at`` all carry the build time, even for suspended or closed accounts.
    """
    now = build_time(as_of)
    widened = raw.select(
        uuid_key("id").alias("id"),
        uuid_key("processor_id").alias("processor_id"),
        "external_merchant_id",
        "merchant_code",
        "legal_name",
        "display_name",
        "country",
        "status",
        now.alias("activated_at"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return pad_to_schema(widened, schemas.MERCHANTS)
