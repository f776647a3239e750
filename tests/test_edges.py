"""Edge inputs: empty tables, any input partitioning, ties and hot keys."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from plateflow.catalog import JOBS
from plateflow.operators.loyalty import rank_by_date
from plateflow.plans import couriers
from plateflow.plans import loyalty
from plateflow.sources import Sources
from plateflow.sources.schemas import DECLARED
from tests.oracle import same_rows
from tests.seed_tables import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="empty-"), {n: [] for n in DECLARED})


GLOBAL = {"items_ordered": [(0,)], "unique_orders": [(0,)], "max_order_size": [(None,)],
          "fully_modified_items": [(None, 0)], "delivery_duration_range": [(None,)],
          "prep_time_size_correlation": [(0, None, None, None)]}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_empty_tables(spark, empty_dir, name):
    rows = [tuple(r) for r in JOBS[name](spark, empty_dir).collect()]
    if name in GLOBAL:
        assert rows == GLOBAL[name]
    elif name.startswith("validate_"):
        assert rows and all(n == 0 for _, n in rows)
    elif name.startswith("load_"):
        assert all(n == 0 for _, n in rows)
    else:
        assert rows == []


def test_results_do_not_depend_on_partitioning(spark, sf001):
    s = Sources(spark, sf001)
    purchases, menu, members = s.purchases(), s.menu(), s.memberships()
    for plan in (loyalty.member_lifetime_rank, loyalty.member_purchase_rank,
                 loyalty.first_purchase_after_joining):
        one = plan(purchases.coalesce(1), menu, members)
        many = plan(purchases.repartition(13), menu, members.repartition(5))
        ok, why = same_rows([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()])
        assert ok, why


def test_rank_by_date_matches_rank_window_on_a_hot_customer(spark):
    # Made-up rows: one customer holds most rows, with ties on dates; one never joined.
    rows = [("HOT", dt.date(2021, 1, 1 + i % 20)) for i in range(400)]
    rows += [("COLD", dt.date(2021, 2, 1)), ("COLD", dt.date(2021, 2, 1)), ("COLD", dt.date(2021, 2, 3)),
             ("NONE", dt.date(2021, 3, 1)), (None, dt.date(2021, 3, 1))]
    priced = spark.createDataFrame(rows, "customer_id string, order_date date")
    joined = spark.createDataFrame([("HOT", dt.date(2021, 1, 8)), ("COLD", dt.date(2021, 2, 1))],
                                   "customer_id string, join_date date")
    flagged = priced.join(joined, "customer_id", "left").select("customer_id", "order_date", F.when(
        F.col("join_date") <= F.col("order_date"), "Y").otherwise("N").alias("member"))
    for among_members, keys in ((True, ["customer_id", "member"]), (False, ["customer_id"])):
        got = rank_by_date(priced, joined, among_members).select("customer_id", "order_date", "member", "rnk")
        window = Window.partitionBy(*keys).orderBy("order_date")
        expected = flagged.withColumn("rnk", F.when(F.col("member") == "Y", F.rank().over(window)))
        ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
        assert ok, why


def test_purchases_after_joining_are_numbered_without_gaps_however_many(spark):
    # Made-up rows: one member buys two dishes very often on one day.
    purchases = spark.range(25_003).select(F.lit("K1").alias("customer_id"),
                                           F.lit(dt.date(2021, 1, 2)).alias("order_date"),
                                           (F.col("id") % 2 + 1).alias("product_id"))
    menu = spark.createDataFrame([(1, "curry", 15), (2, "ramen", 12)],
                                 "product_id long, product_name string, price int")
    members = spark.createDataFrame([("K1", dt.date(2021, 1, 1))], "customer_id string, join_date date")
    rows = loyalty.first_purchase_after_joining(purchases, menu, members).orderBy("rn").collect()
    assert [r["rn"] for r in rows] == list(range(1, 25_004))
    assert [r["product_name"] for r in rows] == ["curry"] * 12_502 + ["ramen"] * 12_501


def test_speed_trend_matches_numbered_regression(spark):
    # Made-up cleaned trips: a busy courier spread over many days, equal pickup times,
    # and couriers with one or two trips.
    base = dt.datetime(2021, 1, 1, 8)
    rows = [(i, 42, base + dt.timedelta(hours=5 * i), Decimal(1 + i % 9), 10 + i % 7, "")
            for i in range(500)]
    rows += [(9000, 42, base, Decimal(3), 12, ""), (9001, 7, base, Decimal(5), 20, ""),
             (9002, 8, base, Decimal(5), 20, ""),
             (9003, 8, base + dt.timedelta(days=3), Decimal(6), 15, "")]
    trips = spark.createDataFrame(rows, "order_id long, courier_id long, pickup_time "
                                  "timestamp_ntz, distance decimal(10,0), duration int, "
                                  "cancellation string")
    got = couriers.speed_trend_by_courier(trips)
    speed = F.col("distance").cast("double") / (F.col("duration") / 60.0)
    numbered = trips.withColumn("seq", F.row_number().over(Window.partitionBy("courier_id")
                                .orderBy("pickup_time", "order_id", "distance", "duration")))
    expected = numbered.groupBy("courier_id").agg(
        F.count(F.lit(1)), F.avg(speed),
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope(speed, F.col("seq").cast("double"))))
    ok, why = same_rows([tuple(r) for r in got.collect()],
                        [tuple(r) for r in expected.collect()], rel_tol=1e-7, abs_tol=1e-9)
    assert ok, why
