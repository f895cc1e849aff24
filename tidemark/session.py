"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions, which the
# sales data needs (one item is on a tenth of the lines, one warehouse ships a
# third of them).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Streaming aggregations keep every group (no line is dropped for
    # lateness); RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder, which is then also set as
    the checkpoint folder; a cluster must name a shared one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tidemark-")
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = base
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"
