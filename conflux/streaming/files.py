"""Syncing landed export files into a raw table, each file exactly once.

The landing folder is read as a stream of files with the export's declared schema. Progress
(which files were taken) lives in the checkpoint, and each micro-batch is one commit of the raw
table, so stopping the job at any point and starting it again neither loses nor repeats
rows. Every field is validated as in a batch load; a malformed row or a blank line fails its
micro-batch before anything of that batch is committed. Many tasks parse one large file, unless its
fields span lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from conflux import schemas
from conflux.functions.frames import union_all
from conflux.sources.csv_feeds import CSV_READ_OPTIONS, REJECTS, inspect_files, read_export_text, text_schema, validate
from conflux.sources.versions import commit, write_part


def read_export_stream(
    spark: SparkSession,
    landing_folder: str,
    table: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Export files arriving in ``landing_folder`` as a stream of text rows."""
    reader = spark.readStream.options(**CSV_READ_OPTIONS).option("multiLine", "true" if multiline else "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(text_schema(table)).csv(landing_folder)


def fail_on_rejects(validated: DataFrame, table: str) -> Column:
    """A filter condition that is true for valid rows and raises on a malformed one."""
    message = F.concat(
        F.lit(f"malformed row in {table}: "),
        F.to_json(F.col(REJECTS)),
    )
    return F.when(F.size(REJECTS) > 0, F.raise_error(message)).otherwise(F.lit(True))


def typed_stream(
    spark: SparkSession,
    landing_folder: str,
    table: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validated, typed rows of an export stream; a malformed row fails the micro-batch.

    ``max_files_per_trigger`` bounds each micro-batch; a backlog is then taken in several
    batches instead of one.
    """
    validated = validate(read_export_stream(spark, landing_folder, table, multiline, max_files_per_trigger), table)
    return validated.where(fail_on_rejects(validated, table)).select(*schemas.RAW_SCHEMAS[table].fieldNames())


def read_arrived(spark: SparkSession, files: Iterable[str], table: str) -> DataFrame:
    """Validated, typed rows of export files, named as in Spark's file metadata; reading a malformed row raises.

    Files whose fields stay within their lines are parsed by as many tasks as their size calls for, and
    blank lines in them raise at once. Only files with fields that span lines take one task each.
    """
    paths = [unquote(file) for file in files]
    # Readers take a path as a pattern, in which some signs have a meaning.
    patterns = {path: re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths}
    lines = {unquote(file): found for file, found in inspect_files(spark, list(patterns.values())).items()}
    if blank := [path for path in paths if lines[path].blank]:
        raise ValueError(f"blank lines in exports of {table}: {', '.join(sorted(blank)[:20])}")
    frames = []
    for multiline in (False, True):
        if chosen := [patterns[path] for path in paths if lines[path].multiline == multiline]:
            validated = validate(read_export_text(spark, chosen, table, multiline), table)
            frames.append(validated.where(fail_on_rejects(validated, table)).select(*schemas.RAW_SCHEMAS[table].fieldNames()))
    return union_all(frames)


def sync_feed(
    spark: SparkSession,
    table: str,
    landing_folder: str,
    raw_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every new export file of ``landing_folder`` to the raw table in ``raw_folder``.

    Runs until all files available at start are taken, then stops. Read the table with
    :func:`conflux.sources.tables.scan`. Each micro-batch is one commit, labelled with the stream's id in its
    checkpoint, so a batch that is repeated after a crash adds its rows once.
    """
    arrivals = read_export_stream(spark, landing_folder, table, multiline=False, max_files_per_trigger=max_files_per_trigger)

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        query = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        files = [row.file for row in batch.distinct().collect()]
        if files:
            part = write_part(read_arrived(session, files, table), raw_folder, table)
            commit(session, raw_folder, {table: part}, label=f"{query}/{batch_id}")

    return (
        arrivals.select(F.col("_metadata.file_path").alias("file"))
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
