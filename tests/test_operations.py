"""Laws of the delivery operations, late-pickup alerts, recommendations and the return model."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plateflow.catalog import REFERENCE_SQL
from plateflow.plans import operations
from plateflow.plans import recommendations
from plateflow.plans.recommendations import dish_recommendations
from plateflow.plans.returns import fit_return_model, score_returns
from plateflow.sources import Sources
from plateflow.streaming.jobs import stream_late_pickups
from tests.oracle import duckdb_rows, same_rows

TRIPS = ("order_id bigint, courier_id bigint, pickup_time string, distance string, duration string, "
         "cancellation string")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_a_trip_of_many_days_counts_in_every_hour(spark):
    trips = spark.createDataFrame(
        [(1, 7, "2021-01-01 10:30:00", "5km", "4320 minutes", None), (2, 7, "2021-01-01 10:59:59", "5", "60", None),
         (3, 7, "2021-01-02 12:00:00", "5", "60", "null"), (4, 8, "2021-01-01 23:59:59", None, None, "Customer"),
         (5, 8, "null", "5", "60", None), (6, 9, "2021-01-01 08:00:00", "5", "-3", None)], TRIPS)
    got = {(r[0], r[1]): r[2] for r in operations.courier_hourly_load(trips).collect()}
    ten = datetime(2021, 1, 1, 10)
    expected = {(7, ten + timedelta(hours=h)): 1 for h in range(73)}
    expected[7, ten] = expected[7, ten + timedelta(hours=1)] = expected[7, datetime(2021, 1, 2, 12)] = 2
    expected |= {(8, datetime(2021, 1, 1, 23)): 1, (9, datetime(2021, 1, 1, 8)): 1}
    assert got == expected


def test_promises_do_not_see_their_own_date(spark, sf001):
    trips = Sources(spark, sf001).courier_trips()
    last = trips.where("pickup_time <> 'null'").agg(F.max(F.substring("pickup_time", 1, 10))).first()[0]
    slower = trips.withColumn("duration", F.when(F.col("pickup_time").startswith(last), "100000").otherwise(F.col("duration")))

    def promised(df):
        return sorted((r.courier_id, r.promised_trips) for r in operations.delivery_promise_accuracy(df).collect())

    assert promised(trips) == promised(slower)
    assert operations.delivery_promise_accuracy(trips.where("order_id < 0")).collect() == []


@pytest.mark.parametrize("first", ["order_lines", "courier_trips"])
def test_late_pickups_do_not_depend_on_arrival(spark, sf001, first):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    tables = sorted(["order_lines", "courier_trips"], key=lambda name: name != first)

    def arrive(name, part):
        rows = Sources(spark, sf001).table(name).where(F.col("order_id") % 2 == part)
        rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))

    for name in tables:
        arrive(name, 0)
    before = stream_late_pickups(spark, folder).count()
    arrive(tables[0], 1)
    between = stream_late_pickups(spark, folder).count()
    # Lines without their trips look like orders still waiting; the trips withdraw most of these alerts.
    assert between > before if first == "order_lines" else between == before
    arrive(tables[1], 1)
    stream_late_pickups(spark, folder)
    got = stream_late_pickups(spark, folder)
    columns, expected = duckdb_rows(sf001, REFERENCE_SQL["stream_late_pickups"])
    assert got.columns == columns
    ok, why = same_rows(_rows(got), expected)
    assert ok, why


def test_recommendations_fill_up_by_name_and_ignore_repeats(spark):
    menu = spark.createDataFrame([(1, "b", 5), (2, "a", 5), (3, "c", None), (4, "d", 1), (5, "b", 9)],
                                 "product_id bigint, product_name string, price int")
    bought = [("x", 1), ("x", 5), ("x", 2), ("y", 1), ("z", 3), ("z", 4), ("w", 99), ("all", 1), ("all", 2), ("all", 3),
              ("all", 4)]
    purchases = spark.createDataFrame([(c, None, p) for c, p in bought * 2],
                                      "customer_id string, order_date date, product_id bigint")
    got = {}
    for r in sorted(dish_recommendations(purchases, menu, k=2).collect()):
        got.setdefault(r.customer_id, []).append((r.position, r.product_name, round(r.score, 6)))
    # "b" has 3 buyers, two of them also bought "a"; "a", "c" and "d" have 2 buyers each.
    assert got == {"x": [(1, "c", round((1 / 3 + 1 / 2) / 2, 6)), (2, "d", round((1 / 3 + 1 / 2) / 2, 6))],
                   "y": [(1, "a", round(2 / 3, 6)), (2, "c", round(1 / 3, 6))],
                   "z": [(1, "a", 0.5), (2, "b", 0.5)]}
    assert dish_recommendations(purchases.limit(0), menu).collect() == []


def test_recommendations_in_blocks_never_pair_customers_with_dishes(spark, sf001, monkeypatch):
    s = Sources(spark, sf001)
    whole = dish_recommendations(s.purchases(), s.menu())
    # No step sums or sorts one row per customer and untried dish.
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [customer_id" not in plan and "windowspecdefinition(customer_id" not in plan
    monkeypatch.setattr(recommendations, "_BLOCK", 100)
    blocks = dish_recommendations(s.purchases(), s.menu())
    ok, why = same_rows(_rows(whole), _rows(blocks))
    assert ok, why


def test_return_model_with_a_single_visit(spark):
    purchases = spark.createDataFrame([("K1", date(2021, 1, 1), 1)], "customer_id string, order_date date, product_id bigint")
    members = spark.createDataFrame([], "customer_id string, join_date date")
    model = fit_return_model(purchases, members, date(2021, 1, 1))
    rows = score_returns(model, purchases, members, date(2021, 1, 1)).collect()
    assert len(rows) == 1 and 0 <= rows[0].return_probability <= 1 and not rows[0].returned
