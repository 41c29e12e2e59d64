"""Spark session settings and shared storage locations.

Jobs are plain DataFrame code, so any session works. ``build_session`` gives the
settings the jobs are tuned for: adaptive execution (runtime coalescing of small
shuffle partitions and splitting of skewed join partitions), UTC session time,
RocksDB state for streams and no web UI.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (open sessions, event ids inside the lateness window) lives in
    # RocksDB on local disk with changelog checkpoints, not in the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "marketlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset and let the launcher decide. Size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of shuffle
    data at the target scale; adaptive execution coalesces them when smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and job outputs that need a scratch location go below it, so that
    they survive the loss of an executor. Only a local-mode session without the
    setting (such as a test run) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marketlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def shared_folder(spark: SparkSession) -> str:
    """The shared folder itself (``spark.checkpoint.dir``), stable across sessions.

    Spark puts each context's checkpoints in a new subfolder of it; results meant to
    outlive the session (stored tables reused by later runs) go directly below the
    configured folder instead. Without the setting (local runs) this is the
    session's own checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else checkpoint_dir(spark).rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, below the checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "jobs", name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new table below the shared checkpoint folder and read it back.

    Cuts the lineage: later actions read the stored rows instead of recomputing them,
    and the copy outlives any executor. The file system removes the copy when the
    application ends; ``discard`` does so earlier.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    copy = spark.read.schema(df.schema).parquet(path)
    copy.stored_at = path
    return copy


def discard(*copies: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once nothing that is still to be computed reads them."""
    for copy in copies:
        target = copy.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(copy.stored_at)
        target.getFileSystem(copy.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete a folder made by this application when the application ends."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
