"""Prepares documents for training: quality rules, near-duplicates, secrets, packing.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept. What a
stage returns is stored as Parquet and read again, so that a failed run repeats one stage only.
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux.llm import jaccard_join, packing, quality_rules, secret_scan
from conflux.llm.jobs import tokenizer_file
from conflux.llm.storage import small_batches, stored
from conflux.sources.tables import scan


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject, those with a NULL or empty text among them."""
    return small_batches(docs).where(quality_rules.quality(F.col("text")).kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.one_per_group(docs, jaccard_join.similar_groups(small_batches(docs)))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a marker, and count the characters anew."""
    clean = small_batches(docs).withColumn("text", secret_scan.redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into pieces with their token ids and places in training sequences."""
    return packing.packed_pieces(small_batches(docs), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; returns the packed pieces."""
    docs = scan(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
