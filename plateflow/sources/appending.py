"""Appending rows to stored typed tables without rewriting or repeating any."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.sources.loading import schema_mismatch
from plateflow.sources.schemas import declared_schema
from plateflow.streaming.changelog import read_batches, write_batch_once


def _declared(batch: DataFrame, name: str) -> DataFrame:
    """The batch's columns in declared order; ValueError if columns or types differ."""
    declared = declared_schema(name)
    problems = schema_mismatch(batch.schema, declared)
    if problems:
        raise ValueError(f"refusing a batch of {name}: {'; '.join(problems)}")
    return batch.select(*declared.fieldNames())


def append_batch(batch: DataFrame, name: str, folder: str, batch_id: str) -> None:
    """Append ``batch`` to the stored table of source ``name`` at ``folder``.

    Columns are matched by name; a batch whose columns or types differ from
    the declared ones raises ValueError and stores nothing.  Rows stored
    earlier are not touched.  A batch id that is already stored is skipped, and
    a write that stopped half-way never becomes visible, so any batch can be
    sent again.
    """
    write_batch_once(_declared(batch, name), folder, batch_id)


def read_appended(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """All rows appended to the stored table of source ``name``; none before the first batch."""
    declared = declared_schema(name)
    rows = read_batches(spark, folder, declared)
    if rows is None:
        return spark.createDataFrame([], declared)
    return rows.select(*declared.fieldNames())


def _digests(rows: DataFrame, period: Column) -> DataFrame:
    """(period, digest) that tells whether two tables hold the same rows for a period, in any order."""
    values = [c for name in rows.columns for c in (F.col(name), F.col(name).isNull())]
    total = F.sum(F.xxhash64(*values).cast("decimal(20,0)"))
    return rows.groupBy(period.alias("period")).agg(
        F.concat_ws(":", F.count(F.lit(1)), total).alias("digest"))


def append_missing(rows: DataFrame, name: str, folder: str, period: Column) -> None:
    """Append those of ``rows`` that the stored table of source ``name`` lacks.

    ``rows`` holds everything the source has for the periods in it, for
    instance one month or all months so far; ``period`` is a date computed from
    a row's columns, or NULL.  A period that is new is appended as it is.  One
    that is stored already is compared by its digest, and only if that differs
    are its rows compared, so rows that arrive late are added and nothing is
    stored twice.  Repeated rows are quantities: each counts.  Columns are
    checked as in ``append_batch``.
    """
    rows = _declared(rows, name)
    stored = read_appended(rows.sparkSession, name, folder)
    sent = _digests(rows, period).alias("sent")
    known = _digests(stored, period).alias("known")
    changed = (sent.join(known, F.col("sent.period").eqNullSafe(F.col("known.period")), "left")
               .where(~F.col("sent.digest").eqNullSafe(F.col("known.digest")))
               .select("sent.period", "sent.digest", F.col("known.digest").isNull().alias("new")).collect())
    if not changed:
        return

    def within(table: DataFrame, new: bool) -> DataFrame:
        periods = [r.period for r in changed if r.new == new]
        dated = period.isin([p for p in periods if p is not None])
        return table.where(dated | period.isNull() if None in periods else dated)

    missing = within(rows, True)
    if not all(r.new for r in changed):
        missing = missing.union(within(rows, False).exceptAll(within(stored, False)))
    batch_id = hashlib.sha256(repr(sorted((str(r.period), r.digest) for r in changed)).encode()).hexdigest()[:32]
    write_batch_once(missing, folder, f"rows-{batch_id}")
