"""Writing tables as CSV exports for tests (the export format the loaders read)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from conflux import schemas

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.options(**WRITE_OPTIONS).mode(mode).csv(path)
    return path


def raw_table(spark, folder: str, table: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    return df.select(*schemas.RAW_SCHEMAS[table].fieldNames())
