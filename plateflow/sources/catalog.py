"""Publishing tables into a namespace under the shared folder.

Each publish writes a complete new version folder and only then points the
catalog table at it.  A job stopped half way leaves the previous version in
place; rerunning it writes a fresh complete version.  Readers therefore
always see exactly one complete copy, and nothing is ever deleted (old
versions are left for a retention job).
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.session import work_path

_NAME = re.compile(r"^[a-z_][a-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain lower-case identifier: {name!r}")
    return name


def namespace_path(spark: SparkSession, namespace: str) -> str:
    return work_path(spark, "warehouse", _checked(namespace))


def ensure_namespace(spark: SparkSession, namespace: str) -> str:
    """Create the catalog namespace if absent; return its folder."""
    path = namespace_path(spark, namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{path}'")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the storage its path names."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location))


def _fs_listing(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, has _SUCCESS) for each sub-folder of ``folder``; empty if it does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        if status.isDirectory():
            child = status.getPath()
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))
            out.append((child.getName(), bool(done)))
    return out


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A tag for the Parquet files under ``paths`` that changes when a file is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
             .select("path", "length", "modificationTime"))
    count, bits, total = files.select(F.xxhash64("path", "length", F.unix_micros("modificationTime")).alias("file")).agg(
        F.count(F.lit(1)), F.bit_xor("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{count} {bits} {total}".encode()).hexdigest()[:16]


def latest_version(spark: SparkSession, namespace: str, name: str, state: str = "") -> str | None:
    """Folder of the newest complete version of a published table, or None.

    With ``state``, only versions published for that state of their sources count.
    """
    folder = posixpath.join(namespace_path(spark, namespace), _checked(name))
    done = sorted(v for v, ok in _fs_listing(spark, folder) if ok and v.startswith("v") and v.endswith(state))
    return posixpath.join(folder, done[-1]) if done else None


def publish(spark: SparkSession, df: DataFrame, namespace: str, name: str,
            partition_by: list[str] | None = None, state: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of ``namespace.name`` and return the published table.

    The catalog keeps pointing at the previous version until the new one is
    complete.  ``state`` notes which state of its sources (``files_state``,
    taken before they are read) the version was made from, for ``read_state``.
    """
    folder = posixpath.join(ensure_namespace(spark, namespace), _checked(name))
    version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}" + (f"-{state}" if state else "")
    path = posixpath.join(folder, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return register(spark, namespace, name, path)


def register(spark: SparkSession, namespace: str, name: str, path: str) -> DataFrame:
    """Point catalog table ``namespace.name`` at ``path`` (metadata only).

    A table with the same columns is switched in one step, so readers always
    find it.  Only when its columns change is it dropped and created anew; a
    stop in between is mended by ``read_published``.
    """
    ensure_namespace(spark, namespace)
    table = f"{namespace}.{_checked(name)}"
    if spark.catalog.tableExists(table) and spark.table(table).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


def read_published(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """The current version of a published table, registering it if this session has not."""
    table = f"{namespace}.{_checked(name)}"
    if spark.catalog.tableExists(table):
        return spark.table(table)
    path = latest_version(spark, namespace, name)
    if path is None:
        raise FileNotFoundError(f"{table} has never been published")
    return register(spark, namespace, name, path)


def read_state(spark: SparkSession, namespace: str, name: str, state: str) -> DataFrame | None:
    """The version of a published table made from this state of its sources, or None.

    It is read from its own folder, which never changes, so a later publish does not disturb the reader.
    """
    path = latest_version(spark, namespace, name, state)
    return None if path is None else spark.read.parquet(path)
