"""Spark session settings the jobs rely on, and where jobs keep their working files.

The settings matter for correctness, not only speed:

* the session time zone is pinned to UTC so audit timestamps are stable; transaction times
  are zone-less and never shift;
* adaptive execution re-plans joins at run time and splits skewed join partitions, which
  the merchant lookup needs because a few merchant accounts carry a large share of traffic;
* duplicate JSON keys are allowed when validating JSON, matching the last-key-wins reading
  of the staging layer.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def build_session(
    master: str | None = None,
    app_name: str = "conflux",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` applied (the web UI stays off)."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    conf = recommended_conf()
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    # An existing session ignores builder settings; apply the runtime SQL ones explicitly.
    for k, v in conf.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh temporary
    folder is made and registered as the checkpoint folder. On a cluster an unset folder is
    an error: machine-local scratch space does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="conflux-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A folder no other run uses, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/conflux/{purpose}-{uuid.uuid4().hex[:12]}"
