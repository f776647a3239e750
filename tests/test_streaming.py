"""Streaming jobs: results after several arrivals and restarts equal the batch results.

Each test copies a table into a fresh source folder in parts, runs the
stream after every part (a stop and restart each time), then runs it once
more with nothing new.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plateflow.catalog import JOBS
from plateflow.functions.calendar import hour_start
from plateflow.operators.delivery import clean_lines, clean_trips
from plateflow.operators import loyalty as loyalty_plan
from plateflow.sources import Sources
from plateflow.streaming import jobs as streams
from tests.oracle import same_rows


def _arrive(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def fresh(spark):
    return tempfile.mkdtemp(prefix="arrivals-")


def test_lines_and_hourly_volume_over_late_batches(spark, sf001, fresh):
    lines = Sources(spark, sf001).order_lines()
    # The second part holds lines of old hours: late arrivals.
    parts = [lines.where(F.col("order_id") % 3 != 0), lines.where(F.col("order_id") % 3 == 0)]
    for part in parts:
        _arrive(part, fresh, "order_lines")
        streams.stream_clean_order_lines(spark, fresh)
        streams.stream_hourly_item_volume(spark, fresh)
    got_lines = streams.stream_clean_order_lines(spark, fresh)
    ok, why = same_rows(_rows(got_lines), _rows(clean_lines(lines)))
    assert ok, why
    expected = lines.groupBy(hour_start("order_time").alias("w")).agg(
        F.count_distinct("order_id"), F.count("pizza_id"))
    ok, why = same_rows(_rows(streams.stream_hourly_item_volume(spark, fresh)), _rows(expected))
    assert ok, why


def test_trips_resent_across_batches_count_once(spark, sf001, fresh):
    trips = Sources(spark, sf001).courier_trips()
    _arrive(trips, fresh, "courier_trips")
    streams.stream_clean_courier_trips(spark, fresh)
    # Resends of earlier rows arrive in a later file.
    _arrive(trips.where(F.col("order_id") % 5 == 0), fresh, "courier_trips")
    got = streams.stream_clean_courier_trips(spark, fresh)
    ok, why = same_rows(_rows(got), _rows(clean_trips(trips)))
    assert ok, why
    counts = streams.stream_courier_live_counts(spark, fresh)
    expected = clean_trips(trips).groupBy("courier_id").agg(
        F.count(F.lit(1)), F.count("pickup_time"), F.count_if(F.col("cancellation") != ""))
    ok, why = same_rows(_rows(counts), _rows(expected))
    assert ok, why


def test_daily_points_and_sessions_with_restarts(spark, sf001, fresh):
    s = Sources(spark, sf001)
    purchases, lines = s.purchases(), s.order_lines()
    spark.read.parquet(os.path.join(sf001, "menu.parquet")).write.parquet(
        os.path.join(fresh, "menu.parquet"))
    for part in (purchases.where(F.month("order_date") % 2 == 0),
                 purchases.where((F.month("order_date") % 2 == 1) | F.col("order_date").isNull())):
        _arrive(part, fresh, "purchases")
        streams.stream_daily_customer_points(spark, fresh)
    for part in (lines.where(F.col("order_id") % 2 == 0), lines.where(F.col("order_id") % 2 == 1)):
        _arrive(part, fresh, "order_lines")
        streams.stream_order_sessions(spark, fresh)
    points = streams.stream_daily_customer_points(spark, fresh)
    priced = loyalty_plan.priced_purchases(purchases, s.menu(), dated=True)
    score = F.when(F.col("product_name") == "sushi", F.col("price") * 20) \
        .otherwise(F.col("price") * 10)
    expected = priced.groupBy("customer_id", "order_date").agg(F.sum(score.cast("bigint")))
    ok, why = same_rows(_rows(points), _rows(expected))
    assert ok, why
    batch_sessions = JOBS["stream_order_sessions"](spark, sf001)
    ok, why = same_rows(_rows(streams.stream_order_sessions(spark, fresh)), _rows(batch_sessions))
    assert ok, why
