"""Spark session settings and the shared work folder.

Jobs that stage data between steps cut lineage by writing a table into the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage on a cluster; a local temporary folder is only chosen when the
session runs in local mode and nothing was configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "snapdeck", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  When
    neither is set, a local session gets a fresh temporary folder; a cluster
    session raises, since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs")
    # The setting is fixed once the context runs, so a local session gets a
    # checkpoint directory on its context instead.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapdeck-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run's staged data."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
