"""Sessions cut per day and stitched across days equal a plain sequential cut."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plateflow.operators.sessions import sessionize
from plateflow.sources import Sources

GAP = dt.timedelta(minutes=30)


def brute_force(events):
    """events: (key, item, time) rows -> set of (key, start, end, items)."""
    by_key = {}
    for key, _, t in events:
        by_key.setdefault(key, []).append(t)
    out = set()
    for key, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > GAP:
                out.add((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((key, start, prev, n))
    return out


def run(spark, events, bucket="day"):
    df = spark.createDataFrame(events, "k long, i long, t timestamp_ntz")
    return {tuple(r) for r in sessionize(df, "k", "t", bucket=bucket).collect()}


def test_edges_across_midnight_and_exact_gap(spark):
    T = dt.datetime
    events = [
        # a chain of single sessions crossing three midnights
        (1, 1, T(2021, 1, 1, 23, 40)), (1, 2, T(2021, 1, 2, 0, 10)),
        (1, 3, T(2021, 1, 2, 0, 40)), (1, 4, T(2021, 1, 2, 23, 50)),
        (1, 5, T(2021, 1, 3, 0, 15)), (1, 6, T(2021, 1, 3, 0, 45)),
        # exactly 30 minutes joins, 30 minutes and a microsecond splits
        (2, 1, T(2021, 1, 1, 10, 0)), (2, 2, T(2021, 1, 1, 10, 30)),
        (2, 3, T(2021, 1, 1, 11, 0, 0, 1)),
        # ties share a session; a day with several sessions between chained days
        (3, 1, T(2021, 1, 1, 23, 59)), (3, 2, T(2021, 1, 2, 0, 1)), (3, 3, T(2021, 1, 2, 0, 1)),
        (3, 4, T(2021, 1, 2, 12, 0)), (3, 5, T(2021, 1, 2, 23, 45)),
        (3, 6, T(2021, 1, 3, 0, 5)), (3, 7, T(2021, 1, 5, 0, 5)),
        # one event alone
        (4, 1, T(2021, 6, 1, 8, 0)),
    ]
    assert run(spark, events) == brute_force(events)
    assert run(spark, events, bucket="hour") == brute_force(events)


def test_matches_sequential_cut_on_order_lines(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        orders = (Sources(spark, folder).order_lines().where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id", "order_id").agg(F.min("order_time").alias("t")))
        events = [tuple(r) for r in orders.collect()]
        assert run(spark, events) == brute_force(events)
        assert run(spark, events, bucket="hour") == brute_force(events)
