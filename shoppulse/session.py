"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times are computed from epoch values, so
# results do not depend on the zone, but a fixed zone keeps timestamps in
# printed output readable.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # a list of up to this many keys is tested one by one against Parquet's page index
    "spark.sql.parquet.pushdown.inFilterThreshold": "1000",
    # large streaming state lives in RocksDB off the JVM heap; each batch
    # commits only its changes instead of a full snapshot
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "shoppulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is only needed outside ``spark-submit``; ``shuffle_partitions``
    should be sized so that one shuffle partition fits an executor core's
    memory at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a private temporary folder; on a cluster the setting
    is required, because a machine-local folder is not visible to every
    executor and does not survive the loss of one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a shared folder on a cluster")
            configured = tempfile.mkdtemp(prefix="shoppulse-")
        sc.setCheckpointDir(configured)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared working folder for one job run."""
    base = work_dir(spark)
    return f"{base}/shoppulse/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of an input table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
