"""Spark session settings and the shared working folder for job outputs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "newsprism",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone (all stored times are UTC instants), adaptive query
    execution with partition coalescing and skew-join splitting, Arrow for the
    few pandas stages. ``shuffle_partitions`` should be sized so one shuffle
    partition stays around 128-256 MB at the target scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    When neither is set, a session on one machine uses its warehouse folder; on
    a cluster that folder may be local to each machine, so an error is raised.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None  # not every deployment exposes it
    if not root:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "local")):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared working root.

    Every run writes its tables and checkpoints to a new folder, so a run never
    removes or overwrites what an earlier run wrote.
    """
    return f"{work_root(spark)}/newsprism/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, folder: str) -> str:
    """Use ``folder`` as the checkpoint folder only when the session names none; return the one in use."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None  # not every deployment exposes it
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
        current = folder
    return current
