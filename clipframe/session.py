"""Session settings and the shared working folder.

Jobs save intermediate and final tables in a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
local session (tests, a laptop) without that setting gets a fresh temporary
folder; on a cluster a missing setting is an error, because a machine-local
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming dedupe state grows with the number of keys seen; RocksDB keeps it off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "clipframe", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on; extra settings override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up for local sessions only."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs."
            )
        value = tempfile.mkdtemp(prefix="clipframe-")
        try:
            spark.conf.set(CHECKPOINT_CONF, value)
        except Exception:  # a core setting may be fixed once the context runs
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path`` and the path as that file system sees it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system, system.makeQualified(hadoop)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/clipframe-runs/{job}-{uuid.uuid4().hex[:12]}"
