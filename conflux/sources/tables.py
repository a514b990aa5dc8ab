"""Reading stored tables by name.

A *layer folder* holds tables by name, so every job takes folders as arguments and never assumes
where they live. A table is either the sum of its committed parts (:mod:`conflux.sources.versions`),
as loads and builds store it, or a plain Parquet file or folder ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from conflux import schemas
from conflux.sources.versions import History, history, read_parts


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, folder: str, name: str, schema: StructType | None, committed: History) -> DataFrame:
    if name in committed.live:
        return read_parts(spark, folder, name, committed.live[name], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(table_path(folder, name))


def scan(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Scan the table ``name`` of a layer folder (lazy; columns and filters push down)."""
    return _read(spark, folder, name, schema, history(spark, folder))


def read_raw(spark: SparkSession, folder: str, names: Iterable[str] = schemas.RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables of a folder by name, each read with its declared schema, all as of one commit.

    Reading with the declared schema fixes the types and skips schema inference from
    file footers, which matters when a table has many files.
    """
    committed = history(spark, folder)
    return {name: _read(spark, folder, name, schemas.RAW_SCHEMAS[name], committed) for name in names}


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that the processors delivered, numbered in order of arrival."""
    return scan(spark, folder, "deliveries", schemas.DELIVERIES)


def read_marts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three stored marts as of one commit, each with its columns in contract order."""
    committed = history(spark, folder)
    return {name: _read(spark, folder, name, schema, committed).select(*schema.fieldNames()) for name, schema in schemas.MART_SCHEMAS.items()}
