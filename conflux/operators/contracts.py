"""Audits of the marts and raw tables against the declared data contract.

Parquet tables accept but do not enforce NOT NULL, keys or references, so the contract is
checked by Spark jobs over whole tables. Each check returns the violations as rows with a
``rule`` column and never fails the job; callers decide what to do with them.

Every check aggregates before it compares: key checks group by the key (partial
aggregation collapses a hot key on the map side), and the foreign-key check reduces the
child to its distinct values before the anti-join with the parent ids.

The NOT NULL and foreign-key checks also take a table that was rolled up before: its column ``rows``
then says how many rows each of its rows stands for.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from conflux import schemas
from conflux.functions.columns import uuid_key
from conflux.functions.frames import union_all

Marts = Mapping[str, DataFrame]


def _stack(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """An array of (name, value) structs, exploded later into one row per pair."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    )


def _rows(df: DataFrame) -> Column:
    return F.col("rows") if "rows" in df.columns else F.lit(1)


def check_not_null(marts: Marts, required: Mapping[str, tuple[str, ...]] = schemas.REQUIRED_COLUMNS) -> DataFrame:
    """NULL counts of the required columns; one scan per table, columns without NULLs omitted."""
    frames = []
    for table, columns in required.items():
        counts = marts[table].agg(
            *[F.sum(F.when(F.col(c).isNull(), _rows(marts[table]))).alias(c) for c in columns]
        )
        stacked = counts.select(_stack([(c, F.col(c)) for c in columns], "column_name", "violations").alias("s"))
        frames.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("s.column_name").alias("column_name"),
                F.lit("not_null").alias("rule"),
                F.col("s.violations").cast("bigint").alias("violations"),
            )
        )
    return union_all(frames).where(F.col("violations") > 0)


def check_primary_key(marts: Marts, tables: tuple[str, ...] = ("processors", "merchants", "transactions")) -> DataFrame:
    """Ids that are NULL or appear on more than one row, compared as lower-case text."""
    frames = []
    for table in tables:
        counted = marts[table].groupBy(uuid_key("id").alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            counted.where(F.col("id").isNull() | (F.col("row_count") > 1)).select(
                F.lit(table).alias("table_name"), "id", "row_count", F.lit("primary_key").alias("rule")
            )
        )
    return union_all(frames)


def check_unique(marts: Marts, unique: Mapping[str, tuple[str, ...]] = schemas.UNIQUE_COLUMNS) -> DataFrame:
    """Non-NULL values of unique columns that appear on more than one row (exact comparison)."""
    frames = []
    for table, columns in unique.items():
        for column in columns:
            counted = (
                marts[table]
                .where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value"))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
            )
            frames.append(
                counted.select(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "value",
                    "row_count",
                    F.lit("unique").alias("rule"),
                )
            )
    return union_all(frames)


def check_natural_key(marts: Marts, keys: Mapping[str, tuple[str, str]] = schemas.NATURAL_KEYS) -> DataFrame:
    """(processor, key) pairs on more than one row; a NULL in either part exempts the row."""
    frames = []
    for table, (processor_col, key_col) in keys.items():
        counted = (
            marts[table]
            .where(F.col(processor_col).isNotNull() & F.col(key_col).isNotNull())
            .groupBy(uuid_key(processor_col).alias("processor_id"), F.col(key_col).alias("natural_key"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
        )
        frames.append(
            counted.select(
                F.lit(table).alias("table_name"),
                "processor_id",
                "natural_key",
                "row_count",
                F.lit("natural_key").alias("rule"),
            )
        )
    return union_all(frames)


def check_foreign_key(
    marts: Marts, references: tuple[tuple[str, str, str], ...] = schemas.FOREIGN_KEYS
) -> DataFrame:
    """Non-NULL references that match no parent id (UUIDs compared ignoring case).

    Each child table is scanned once: its reference columns are stacked, reduced to
    distinct (column, value) counts, and only those are anti-joined with the parent ids.
    """
    frames = []
    children = sorted({child for child, _, _ in references})
    for child in children:
        refs = [(column, parent) for c, column, parent in references if c == child]
        values = (
            marts[child]
            .select(_stack([(column, uuid_key(column)) for column, _ in refs], "column_name", "value").alias("s"), _rows(marts[child]).alias("n"))
            .select("s.column_name", "s.value", "n")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.sum("n").cast("bigint").alias("row_count"))
        )
        parents = union_all(
            [
                marts[parent].select(F.lit(column).alias("column_name"), uuid_key("id").alias("value"))
                for column, parent in refs
            ]
        ).where(F.col("value").isNotNull())
        missing = values.join(parents, ["column_name", "value"], "left_anti")
        frames.append(
            missing.select(
                F.lit(child).alias("table_name"),
                "column_name",
                "value",
                "row_count",
                F.lit("foreign_key").alias("rule"),
            )
        )
    return union_all(frames)


def audit(marts: Marts) -> DataFrame:
    """Violation counts per (rule, table): NULLs summed for not_null, returned rows otherwise."""
    not_null = check_not_null(marts).groupBy("rule", "table_name").agg(F.sum("violations").alias("violations"))
    others = [
        check_primary_key(marts),
        check_unique(marts),
        check_natural_key(marts),
        check_foreign_key(marts),
    ]
    counted = [df.groupBy("rule", "table_name").agg(F.count(F.lit(1)).alias("violations")) for df in others]
    return union_all([not_null, *counted]).select(
        "rule", "table_name", F.col("violations").cast("bigint").alias("violations")
    )


def check_length(
    raw: Mapping[str, DataFrame],
    limits: Mapping[str, Mapping[str, int]] = schemas.RAW_LENGTH_LIMITS,
) -> DataFrame:
    """Values over their declared character limit, split into trimmable and rejected.

    A value longer than its limit is trimmable when everything past the limit is spaces,
    otherwise rejected; NULL passes. One scan per table.
    """
    frames = []
    for table, columns in limits.items():
        if table not in raw:
            continue
        aggs = []
        for column, limit in columns.items():
            c = F.col(column)
            over = F.char_length(c) > limit
            only_spaces = F.substring(c, limit + 1, 2**31 - 1).rlike(r"^ +\z")
            aggs.append(F.count_if(over & only_spaces).alias(f"{column}__trimmed"))
            aggs.append(F.count_if(over & ~only_spaces).alias(f"{column}__rejected"))
        counts = raw[table].agg(*aggs)
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(column).alias("column_name"),
                            F.lit(limit).alias("max_length"),
                            F.col(f"{column}__trimmed").alias("trimmed"),
                            F.col(f"{column}__rejected").alias("rejected"),
                        )
                        for column, limit in columns.items()
                    ]
                )
            ).alias("s")
        )
        frames.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("s.column_name").alias("column_name"),
                F.col("s.max_length").cast("int").alias("max_length"),
                F.col("s.trimmed").cast("bigint").alias("trimmed"),
                F.col("s.rejected").cast("bigint").alias("rejected"),
            )
        )
    return union_all(frames).where((F.col("trimmed") + F.col("rejected")) > 0)


def check_mart_length(
    marts: Marts, limits: Mapping[str, Mapping[str, int]] = schemas.MART_LENGTH_LIMITS
) -> DataFrame:
    """One row per limited mart column, with or without violations.

    ``longest`` is the length of the longest value. ``trimmed`` counts the values over the limit
    whose excess is only spaces, ``rejected`` the others. One scan per table.
    """
    frames = []
    for table, columns in limits.items():
        measures = []
        for column, limit in columns.items():
            length, fitted = F.char_length(column), F.char_length(fit_to_length(column, limit))
            measures.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.lit(limit).alias("max_length"),
                    F.max(length).alias("longest"),
                    F.count_if((length > limit) & (fitted <= limit)).alias("trimmed"),
                    F.count_if(fitted > limit).alias("rejected"),
                )
            )
        frames.append(marts[table].agg(F.array(*measures).alias("m")).select(F.lit(table).alias("table_name"), F.inline("m")))
    return union_all(frames)


def fit_to_length(c: Column | str, limit: int) -> Column:
    """Cut a value whose excess over ``limit`` is only spaces; leave every other value alone."""
    c = F.col(c) if isinstance(c, str) else c
    excess_is_spaces = (F.char_length(c) > limit) & F.substring(c, limit + 1, 2**31 - 1).rlike(r"^ +\z")
    return F.when(excess_is_spaces, F.substring(c, 1, limit)).otherwise(c)
