"""Sessions of events per key: maximal runs with no gap longer than a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.calendar import hour_start


def _gap_exceeds(earlier, later, gap_seconds: int):
    return later - earlier > F.expr(f"INTERVAL '{gap_seconds}' SECOND")


def sessionize(events: DataFrame, key: str, time: str, gap_seconds: int = 1800,
               bucket: str = "day") -> DataFrame:
    """(key, session_start, session_end, items) for each session of each key.

    ``events`` holds one row per (key, item), e.g. per customer and order, with its ``time``.  A session is a
    maximal run of a key's events, in time order, where each event comes at
    most ``gap_seconds`` after the previous one; events at the same time share
    a session.  ``items`` counts the session's events; since each item occurs
    once per key, that is its number of distinct items.

    The work is bucketed by day so that no task holds all of one key's events:
    sessions are first cut within each (key, day); then, per key, a running sum
    over these pieces joins those that go on past midnight.  A day holds at
    most as many pieces as gaps fit into it, however many events it has.
    ``bucket="hour"`` cuts by
    clock hour instead, for keys that pile many events onto single days.
    """
    if bucket not in ("day", "hour"):
        raise ValueError("bucket must be 'day' or 'hour'")
    cut = F.to_date(time) if bucket == "day" else hour_start(time)
    ev = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_t"), cut.alias("_day"))
    in_day = Window.partitionBy("_key", "_day").orderBy("_t")
    starts = F.lag("_t").over(in_day)
    ev = ev.withColumn("_new", F.when(starts.isNull() | _gap_exceeds(starts, F.col("_t"),
                                                                     gap_seconds), 1).otherwise(0))
    # A range frame gives events at the same time the same running sum.
    ev = ev.withColumn("_local", F.sum("_new").over(in_day.rangeBetween(
        Window.unboundedPreceding, Window.currentRow)))
    local = ev.groupBy("_key", "_day", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("_items"))

    in_key = Window.partitionBy("_key").orderBy("_start")
    previous = F.lag("_end").over(in_key)
    pieces = local.withColumn("_new", F.when(previous.isNull() | _gap_exceeds(previous, F.col("_start"), gap_seconds),
                                             1).otherwise(0))
    merged = pieces.withColumn("_session", F.sum("_new").over(in_key)).groupBy("_key", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_items").cast("bigint").alias("items"))
    return merged.select(F.col("_key").alias(key), "session_start", "session_end", "items")
