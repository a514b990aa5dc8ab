"""Continuous staging and reports over arriving processor export files.

Each processor's landing folder is read as a file stream, validated and conformed exactly
as batch staging does (the registries are read as static tables). Three jobs build on it:

* appending conformed rows to the stored fact, partitioned by (year, month); each micro-batch
  is one commit that is made once, and ids are assigned when a batch is written, never changed
  afterwards;
* keeping the per-processor summary current: each micro-batch is rolled up to its merchant keys
  and added to stored running totals, in one commit;
* keeping daily volume current: a streaming aggregation holds counts and sums per processor and
  day, and the published table is replaced after each micro-batch. No watermark is used: a row
  that arrives weeks late still counts in its own day.

All progress and state live in the checkpoint folder, so a restart resumes without
counting any row twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from conflux.operators import marts, reports
from conflux.operators.marts import union_feeds
from conflux.operators.conform import (
    ID_LATER,
    keyed_feed,
    repeated_accounts,
    stage,
    weighted_volumes,
)
from conflux.providers import PROVIDERS, ProviderSpec
from conflux.sources.sinks import FACT_PARTITION_BY, complete_fact, publish_table
from conflux.sources.tables import scan
from conflux.sources.versions import commit, new_part
from conflux.streaming.files import typed_stream
from conflux.streaming.running_summary import add_batch, registry_state


def conformed_stream(
    spark: SparkSession,
    landing: Mapping[str, str],
    processors: DataFrame,
    merchants: DataFrame,
    providers: Iterable[ProviderSpec] = PROVIDERS,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All feeds' arriving rows conformed to the fact, with date parts.

    ``landing`` maps a raw table name to its landing folder. Ids and the columns that no feed fills are
    left out, for :func:`complete_fact` to add when rows are written.
    """
    staged = [
        stage(
            typed_stream(spark, landing[p.source_table], p.source_table, multiline, max_files_per_trigger),
            processors,
            merchants,
            p,
            ID_LATER,
            padded=False,
        )
        for p in providers
    ]
    return marts.with_date_parts(union_feeds(staged))


def keyed_stream(
    spark: SparkSession,
    landing: Mapping[str, str],
    processors: DataFrame,
    providers: Iterable[ProviderSpec] = PROVIDERS,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All feeds' arriving rows, conformed but not yet resolved to merchant accounts."""
    return union_feeds(
        keyed_feed(
            typed_stream(spark, landing[p.source_table], p.source_table, multiline, max_files_per_trigger),
            processors,
            p,
        )
        for p in providers
    )


def stream_stage_transactions(
    spark: SparkSession,
    landing: Mapping[str, str],
    processors: DataFrame,
    merchants: DataFrame,
    mart_folder: str,
    checkpoint: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append conformed rows of every new file to the fact stored in ``mart_folder``; stops when done.

    A micro-batch that is repeated after a crash has the same number and is not added again.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        part = new_part(mart_folder, "transactions")
        # Sorted before they are completed, so that the rows to sort are short.
        complete_fact(batch.sortWithinPartitions(*FACT_PARTITION_BY)).write.partitionBy(*FACT_PARTITION_BY).parquet(part)
        commit(batch.sparkSession, mart_folder, {"transactions": part}, label=f"{query}/{batch_id}")

    return (
        conformed_stream(spark, landing, processors, merchants, PROVIDERS, multiline, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_processor_summary(
    spark: SparkSession,
    landing: Mapping[str, str],
    processors: DataFrame,
    merchants: DataFrame,
    report_folder: str,
    checkpoint: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain ``processor_summary`` in ``report_folder`` while files arrive.

    Each micro-batch changes the running totals by its own rows (:mod:`conflux.streaming.running_summary`).
    After a registry has changed, the next micro-batch resolves all merchants again. Read the report
    with :func:`conflux.sources.tables.scan`.
    """
    registry = registry_state(processors, merchants)

    def add(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_batch(batch, processors, merchants, report_folder, registry, f"{query}/{batch_id}")

    return (
        keyed_stream(spark, landing, processors, PROVIDERS, multiline, max_files_per_trigger)
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_daily_volume(
    spark: SparkSession,
    landing: Mapping[str, str],
    processors: DataFrame,
    merchants: DataFrame,
    report_folder: str,
    checkpoint: str,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain ``daily_processor_volume`` in ``report_folder``; late rows count in their day."""
    publish_table(repeated_accounts(merchants), report_folder, "repeated_accounts")
    repeated = scan(spark, report_folder, "repeated_accounts")
    arriving = keyed_stream(spark, landing, processors, PROVIDERS, multiline, max_files_per_trigger)
    # One row of state per processor and day.
    daily = weighted_volumes(arriving, repeated, ("date",))

    def publish(state: DataFrame, batch_id: int) -> None:
        publish_table(reports.daily_processor_volume(state), report_folder, "daily_processor_volume")

    return (
        daily.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
