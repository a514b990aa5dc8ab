"""Running the transformation models: staging, then the three stored marts.

Staging results stay lazy (views); only the marts are written, side by side. Each mart is
a full rebuild that replaces the previous one, so running the models twice leaves the same
tables. A run replaces all three in one step once all are written: readers find the marts of one
run, also while the next one works. Any failing model raises and leaves the last build in place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux import schemas
from conflux.functions.frames import row_counts
from conflux.operators import acceptance, marts
from conflux.operators.conform import ID_LATER, ID_RANDOM
from conflux.operators.deliveries import latest_status_per_transaction
from conflux.plans.parallel import run_all
from conflux.providers import PROVIDERS, ProviderSpec
from conflux.sources.sinks import publish_view, write_fact
from conflux.sources.tables import read_marts, scan
from conflux.sources.versions import PART, commit, history, write_part

MART_NAMES = ("processors", "merchants", "transactions")


def stage_views(
    raw: Mapping[str, DataFrame],
    providers: Iterable[ProviderSpec] = PROVIDERS,
    as_of: dt.datetime | None = None,
    id_mode: str = ID_RANDOM,
) -> dict[str, DataFrame]:
    """The six staging results, each published as a temporary view ``stg_<name>``.

    Transaction views draw fresh random ids on every read unless ``id_mode`` is ``"stable"``.
    """
    views = {}
    for name, df in marts.stage_all(raw, providers, ID_LATER if id_mode == ID_RANDOM else id_mode).items():
        view = f"stg_{name}_transactions"
        views[view] = publish_view(df, view, random_id="id" if id_mode == ID_RANDOM else None)
    views["stg_processors"] = publish_view(marts.processors_dimension(raw, as_of), "stg_processors")
    views["stg_merchants"] = publish_view(marts.merchants_dimension(raw, as_of), "stg_merchants")
    return views


def _publish(spark: SparkSession, folder: str, parts: Mapping[str, str]) -> None:
    """Let the written marts replace the last build, under their published names too."""
    commit(spark, folder, parts, replace=True)
    for name in parts:
        if name in MART_NAMES and _published_from(spark, name, folder):
            _publish_name(spark, folder, name)


def build_processors_mart(raw: Mapping[str, DataFrame], folder: str, as_of: dt.datetime | None = None) -> str:
    """Replace the processor dimension; returns the path of the new build."""
    df = marts.processors_dimension(raw, as_of)
    path = write_part(df, folder, "processors")
    _publish(df.sparkSession, folder, {"processors": path})
    return path


def build_merchants_mart(raw: Mapping[str, DataFrame], folder: str, as_of: dt.datetime | None = None) -> str:
    """Replace the merchant dimension; returns the path of the new build."""
    df = marts.merchants_dimension(raw, as_of)
    path = write_part(df, folder, "merchants")
    _publish(df.sparkSession, folder, {"merchants": path})
    return path


def store_fact(
    raw: Mapping[str, DataFrame], folder: str, providers: Iterable[ProviderSpec] = PROVIDERS, id_mode: str = ID_RANDOM
) -> str:
    """Write the fact built from the raw tables, to be committed by the caller; returns its path."""
    providers = tuple(providers)
    rows = sum(raw[p.source_table].count() for p in providers)
    return write_fact(marts.filled_fact(raw, providers, id_mode), folder, rows=rows)


def build_transactions_mart(
    raw: Mapping[str, DataFrame],
    folder: str,
    providers: Iterable[ProviderSpec] = PROVIDERS,
    id_mode: str = ID_RANDOM,
) -> str:
    """Write the fact once, so its ids are fixed from then on, laid out by (year, month); returns the path of the new build."""
    path = store_fact(raw, folder, providers, id_mode)
    _publish(raw["merchants"].sparkSession, folder, {"transactions": path})
    return path


def _publish_name(spark: SparkSession, folder: str, name: str) -> None:
    base, parts = f"{folder.rstrip('/')}/{name}", history(spark, folder).live[name]
    columns = ", ".join(f"`{c}`" for c in schemas.MART_SCHEMAS[name].fieldNames())
    files = ["parquet.`" + f"{base}/{PART}={p}".replace("`", "``") + "`" for p in parts]
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS " + " UNION ALL ".join(f"SELECT {columns} FROM {f}" for f in files))


def _published_from(spark: SparkSession, name: str, folder: str) -> bool:
    """Whether the catalog has ``name`` as a view of the mart in ``folder``."""
    if not spark.catalog.tableExists(name):
        return False
    text = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").collect()}.get("View Text")
    return f"{folder.rstrip('/')}/{name}/{PART}=".replace("`", "``") in (text or "")


def publish_names(spark: SparkSession, folder: str) -> None:
    """Publish the stored marts of ``folder`` in the session catalog's current database, as processors, merchants and transactions.

    Each name is a view over the mart's files, with the columns in contract order; later builds in
    the same folder replace it. Other sessions of the application find the names at once; later
    applications do if Spark has a persistent catalog (Hive support), or after calling this again,
    which rebuilds nothing.
    """
    for name in MART_NAMES:
        _publish_name(spark, folder, name)


def publish_valid_transactions(
    spark: SparkSession, fact: DataFrame, processors: DataFrame, deliveries: DataFrame, folder: str
) -> DataFrame:
    """Write ``valid_transactions`` and ``refused_transactions`` to ``folder``, replacing the last build.

    Refused rows carry the rule they break (:func:`acceptance.judge_transactions`). Returns the
    accepted rows as stored.
    """
    judged = acceptance.judge_transactions(fact, processors, latest_status_per_transaction(deliveries)).persist()
    try:
        parts = {
            "valid_transactions": write_part(judged.where(F.col(acceptance.RULE).isNull()).drop(acceptance.RULE), folder, "valid_transactions"),
            "refused_transactions": write_part(judged.where(F.col(acceptance.RULE).isNotNull()), folder, "refused_transactions"),
        }
    finally:
        judged.unpersist()
    _publish(spark, folder, parts)
    return scan(spark, folder, "valid_transactions", schemas.STAGED_TRANSACTIONS)


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(table_name, row_count)`` of the stored marts."""
    stored = read_marts(spark, folder)
    return row_counts({name: stored[name] for name in MART_NAMES})


def run_models(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    folder: str,
    providers: Iterable[ProviderSpec] = PROVIDERS,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Build the staging views and write the three marts into ``folder``; returns row counts.

    One ``as_of`` time is shared by both dimensions (the current time when not given).
    """
    when = as_of or dt.datetime.now(dt.timezone.utc)
    stage_views(raw, providers, when)
    parts = run_all(
        {
            "processors": lambda: write_part(marts.processors_dimension(raw, when), folder, "processors"),
            "merchants": lambda: write_part(marts.merchants_dimension(raw, when), folder, "merchants"),
            "transactions": lambda: store_fact(raw, folder, providers),
        }
    )
    _publish(spark, folder, parts)
    return mart_row_counts(spark, folder)
