"""Session settings the jobs expect, and the shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for any wall-clock rendering, adaptive execution to coalesce
# small shuffle partitions and split skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "rivulet", **conf: str) -> SparkSession:
    """A session with ``DEFAULT_CONF`` plus ``conf``."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``), where jobs keep
    stream checkpoints and state tables. A local session without one gets a fresh folder; a
    cluster session without one is an error, since a machine-local folder would not survive the
    loss of an executor."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="rivulet-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, "rivulet", job, uuid.uuid4().hex)
