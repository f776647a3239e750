"""An append-only log of batches, each stored exactly once.

A batch's rows go to ``rows/batch_id=<id>/attempt=<unique>`` and become
visible when a record naming that attempt appears under ``commits``.  The
record is moved into place in one step and never replaced, so a write that
stopped half-way stays invisible, a batch that is sent again adds nothing, and
of two writers of one batch a single one wins.  No file is ever deleted.

Stateful streaming aggregations log, per micro-batch, the rows whose value
changed ("update" output mode); ``latest`` folds such a log into the current
value per key.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.sources.catalog import path_exists


def _commit(spark: SparkSession, attempt: str, record: str, text: str) -> None:
    """Publish ``text`` as the file ``record``, prepared next to the attempt's rows, unless one is there."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    draft, final = path(posixpath.join(attempt, "_record")), path(record)
    files = final.getFileSystem(conf)
    files.mkdirs(final.getParent())
    out = files.create(draft, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    never_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(
            files.makeQualified(draft), files.makeQualified(final), never_replace)
    except Exception:
        if not path_exists(spark, record):  # otherwise another writer stored the batch first
            raise


def write_batch_once(batch: DataFrame, folder: str, batch_id: int | str) -> None:
    """Append one batch's rows to the log at ``folder`` unless that batch is stored already."""
    spark = batch.sparkSession
    record = posixpath.join(folder, "commits", str(batch_id))
    if path_exists(spark, record):
        return
    name = posixpath.join(f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
    attempt = posixpath.join(folder, "rows", name)
    batch.write.mode("errorifexists").parquet(attempt)
    _commit(spark, attempt, record, name)


def read_batches(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of all stored batches with their ``batch_id``, or None before the first batch."""
    records = posixpath.join(folder, "commits")
    stored = [r[0] for r in spark.read.text(records).collect()] if path_exists(spark, records) else []
    if not stored:
        return None
    rows = posixpath.join(folder, "rows")
    reader = spark.read.option("basePath", rows)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[posixpath.join(rows, name) for name in stored])


def latest(spark: SparkSession, folder: str, keys: list[str], values: list[str],
           schema: str) -> DataFrame:
    """Current value per key: the row from the highest batch id that updated it.

    ``schema`` is the DDL of the result, used when nothing was logged yet.
    """
    log = read_batches(spark, folder)
    if log is None:
        return spark.createDataFrame([], schema)
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
