"""The whole batch run: landed CSV exports to raw tables, marts, audit and the report.

One entry point takes the landing folder and the output root:

1. load the six exports with their declared schemas, validating every field; one bad
   field anywhere fails the run before anything is written;
2. replace the six raw tables (a rerun on the same files gives the same tables);
3. build the three marts, the fact partitioned by (year, month);
4. audit the marts and store the violation counts as a table, without failing on them;
5. compute the per-processor summary from the stored marts and store it (side by side
   with the audit, since both only read the marts).

Any failure raises; nothing reports success after an error. After a failed or stopped run,
rerunning on the same files rebuilds every table from scratch.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conflux import schemas
from conflux.operators import contracts, reports
from conflux.operators.marts import volumes_of_fact
from conflux.plans import models
from conflux.plans.parallel import run_all
from conflux.sources.csv_feeds import load_exports
from conflux.sources.sinks import publish_table
from conflux.sources.tables import read_marts, read_raw, table_path

EXPORT_SUFFIX = ".csv"


def landed_exports(landing_folder: str, tables: tuple[str, ...] = schemas.RAW_TABLES) -> dict[str, str]:
    """Export path of each raw table in a landing folder: ``<landing>/<table>.csv``
    (a file, or a folder of part files)."""
    return {t: os.path.join(landing_folder, f"{t}{EXPORT_SUFFIX}") for t in tables}


def layer_folders(output_root: str) -> dict[str, str]:
    return {layer: f"{output_root.rstrip('/')}/{layer}" for layer in ("raw", "marts", "reports", "staging")}


def run_pipeline(
    spark: SparkSession,
    landing_folder: str,
    output_root: str,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Run load, models, audit and report; returns the stored summary, busiest first."""
    layers = layer_folders(output_root)
    staging = f"{layers['staging']}/{uuid.uuid4().hex[:12]}"
    load_exports(spark, landed_exports(landing_folder), layers["raw"], staging, mode="overwrite")
    raw = read_raw(spark, layers["raw"])
    models.run_models(spark, raw, layers["marts"], as_of=as_of)
    stored = read_marts(spark, layers["marts"])
    summary = reports.processor_summary(volumes_of_fact(stored["transactions"]), stored["processors"])
    run_all(
        {
            "audit": lambda: publish_table(contracts.audit(stored), layers["reports"], "audit"),
            "summary": lambda: publish_table(summary, layers["reports"], "processor_summary"),
        }
    )
    return spark.read.parquet(table_path(layers["reports"], "processor_summary")).orderBy(
        F.desc("transaction_count"), F.asc("processor")
    )
