"""Session settings and the shared working folder.

Jobs that write (catalog tables, reports, streaming sinks and their
checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so
written tables and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins and partition
# counts from runtime statistics and splits skewed shuffle partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "plateflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set: writing jobs need a folder every executor
    can reach, and a machine-local default would lose data on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or an object store)")
    return folder.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, "warehouse", "lines")``."""
    return posixpath.join(shared_dir(spark), "plateflow", *parts)


def source_tag(path: str) -> str:
    """A short stable tag for a source location.

    Outputs derived from different inputs (for instance two data sets of
    different size) must not share a sink or a streaming checkpoint, so the
    tag becomes part of their folder names.
    """
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]
