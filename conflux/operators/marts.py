"""The transactions fact and the two dimensions, as DataFrames.

``transactions_fact`` is the lazy plan of the fact straight from the raw tables; reports
take it (or the stored fact read back) as input, so Catalyst prunes it to the columns a
report needs and pushes filters into the raw scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from conflux import schemas
from conflux.functions.columns import date_parts
from conflux.functions.frames import union_all
from conflux.operators.conform import (
    ID_LATER,
    ID_RANDOM,
    dimension_columns,
    keyed_feed,
    resolve_keys,
    repeat_by_accounts,
    rollup_keys,
    stage,
    stage_merchants,
    stage_processors,
    volume_measures,
    weighted_volumes,
)
from conflux.operators.joins import broadcast_if_few
from conflux.providers import PROVIDERS, ProviderSpec


def union_feeds(frames: Iterable[DataFrame]) -> DataFrame:
    """``UNION ALL`` of staged feeds; duplicates are kept."""
    return union_all(frames)


def with_date_parts(df: DataFrame, column: str = "created_at") -> DataFrame:
    """Add integer ``year``, ``month`` and ``day`` of a zone-less timestamp (NULL for NULL)."""
    return df.withColumns(date_parts(column))


def stage_all(
    raw: Mapping[str, DataFrame],
    providers: Iterable[ProviderSpec] = PROVIDERS,
    id_mode: str = ID_RANDOM,
) -> dict[str, DataFrame]:
    """Staged transactions of every provider, keyed by processor name."""
    return {
        p.processor_name: stage(raw[p.source_table], raw["processors"], raw["merchants"], p, id_mode)
        for p in providers
    }


def build_transactions(staged: Iterable[DataFrame]) -> DataFrame:
    """The 45-column fact: all staged rows plus the calendar parts of ``created_at``."""
    fact = with_date_parts(union_feeds(staged))
    return fact.select(*schemas.TRANSACTIONS.fieldNames())


def transactions_fact(
    raw: Mapping[str, DataFrame],
    providers: Iterable[ProviderSpec] = PROVIDERS,
    id_mode: str = ID_RANDOM,
) -> DataFrame:
    """The transactions fact computed from the raw tables (lazy)."""
    return build_transactions(stage_all(raw, providers, id_mode).values())


def filled_fact(
    raw: Mapping[str, DataFrame],
    providers: Iterable[ProviderSpec] = PROVIDERS,
    id_mode: str = ID_RANDOM,
) -> DataFrame:
    """The fact with only the columns that feeds fill, for :func:`conflux.sources.sinks.write_fact` to complete.

    Random ids are left out too. So less is moved to lay the fact out. A small registry is broadcast.
    """
    merchants = broadcast_if_few(raw["merchants"])
    mode = ID_LATER if id_mode == ID_RANDOM else id_mode
    return with_date_parts(
        union_feeds(stage(raw[p.source_table], raw["processors"], merchants, p, mode, padded=False) for p in providers)
    )


def processors_dimension(raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    return stage_processors(raw["processors"], as_of)


def merchants_dimension(raw: Mapping[str, DataFrame], as_of: dt.datetime | None = None) -> DataFrame:
    return stage_merchants(raw["merchants"], as_of)


def transactions_volumes(
    raw: Mapping[str, DataFrame],
    dims: tuple[str, ...] = (),
    providers: Iterable[ProviderSpec] = PROVIDERS,
) -> DataFrame:
    """The fact rolled up to (processor_id, merchant_id, *dims), computed from the raw tables.

    Each feed is aggregated per raw merchant key first; the rollups of all feeds then
    resolve their keys to merchant accounts in one join (:func:`conform.resolve_keys`).
    Rows are additive rather than unique per grain: different unresolved keys all give a
    NULL ``merchant_id``, so consumers aggregate, as every report does.
    """
    rolled = union_feeds(
        rollup_keys(keyed_feed(raw[p.source_table], raw["processors"], p), dims) for p in providers
    )
    return resolve_keys(rolled, raw["merchants"])


def plain_volumes(
    raw: Mapping[str, DataFrame],
    repeated: DataFrame,
    dims: tuple[str, ...] = (),
    providers: Iterable[ProviderSpec] = PROVIDERS,
) -> DataFrame:
    """The fact rolled up to (processor_id, *dims) without any merchant account.

    ``repeated`` is the stored result of :func:`conform.repeated_accounts`.
    """
    return union_feeds(weighted_volumes(keyed_feed(raw[p.source_table], raw["processors"], p), repeated, dims) for p in providers)


def fact_without_merchants(
    raw: Mapping[str, DataFrame], repeated: DataFrame, providers: Iterable[ProviderSpec] = PROVIDERS
) -> DataFrame:
    """The fact's rows with the columns that feeds fill, but for the merchant account.

    ``repeated`` is the stored result of :func:`conform.repeated_accounts`.
    """
    return union_feeds(repeat_by_accounts(keyed_feed(raw[p.source_table], raw["processors"], p), repeated) for p in providers)


def volumes_of_fact(fact: DataFrame, dims: tuple[str, ...] = ()) -> DataFrame:
    """A stored or streamed fact rolled up to (processor_id, merchant_id, *dims)."""
    return fact.groupBy("processor_id", "merchant_id", *dimension_columns(dims)).agg(*volume_measures())
