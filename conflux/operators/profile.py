"""Column profiles of tables, read before a processor's field mapping is written or changed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from conflux.functions.frames import union_all


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of the tables: rows, NULLs, distinct values, the commonest value's rows, text lengths.

    Counts are exact. Each table is scanned once; its values are counted before they are
    shuffled, so frequent values and NULLs cost one row per task. Lengths are in characters and
    NULL for columns that hold no text.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, f.name, isinstance(f.dataType, StringType)) for t, df in tables.items() for f in df.schema.fields]
    listed = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    values = union_all(
        df.select(
            F.lit(table).alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])),
        )
        for table, df in tables.items()
    )
    key = ["table_name", "column_name"]
    counted = values.groupBy(*key, "value").agg(F.count("*").alias("n")).withColumn("length", F.char_length("value"))
    filled = F.when(F.col("value").isNotNull(), F.col("n"))
    measured = counted.groupBy(*key).agg(
        F.sum("n").alias("row_count"), F.sum(filled).alias("filled"), F.count("value").alias("distinct_count"),
        F.max(filled).alias("top_count"), F.min("length").alias("shortest"), F.max("length").alias("longest"),
    )
    zero = F.lit(0).cast("bigint")
    return listed.join(measured, key, "left").select(
        *key,
        F.coalesce("row_count", zero).alias("row_count"),
        (F.coalesce("row_count", zero) - F.coalesce("filled", zero)).alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
        F.coalesce("top_count", zero).alias("top_count"),
        F.when(F.col("is_text"), F.col("shortest")).alias("min_length"),
        F.when(F.col("is_text"), F.col("longest")).alias("max_length"),
    )
