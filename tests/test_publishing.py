"""Loading, publishing, the monthly report and the trip-state merge: reruns keep one copy."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from plateflow.catalog import JOBS
from plateflow.jobs.maintenance import upsert_trips
from plateflow.operators.delivery import clean_trips
from plateflow.sources import Sources
from plateflow.sources.loading import load_tables
from tests.oracle import same_rows


def test_loads_twice_leave_one_copy(spark, sf001):
    for _ in range(2):
        loaded = dict(JOBS["load_loyalty_tables"](spark, sf001).collect())
    for name in ("purchases", "menu", "memberships"):
        source = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        assert loaded[name] == source.count() == spark.table(f"loyalty.{name}").count()
        ok, why = same_rows([tuple(r) for r in spark.table(f"loyalty.{name}").collect()],
                            [tuple(r) for r in source.collect()])
        assert ok, why
    delivery = dict(JOBS["load_delivery_tables"](spark, sf001).collect())
    assert set(delivery) == {"order_lines", "courier_trips", "couriers", "pizza_types",
                             "pizza_recipes", "toppings"}


def test_mistyped_source_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="mistyped-")
    # Made-up rows whose product_id arrives as text.
    spark.createDataFrame([("K000000001", None, "7")],
                          "customer_id string, order_date date, product_id string") \
        .write.parquet(os.path.join(folder, "purchases.parquet"))
    out = load_tables(spark, folder, ["purchases"], "refusal_check")
    assert out.collect() == []
    assert not spark.catalog.tableExists("refusal_check.purchases")


def test_monthly_report_rerun_replaces_months(spark, sf001):
    first = sorted(tuple(r) for r in JOBS["monthly_sales_report"](spark, sf001).collect())
    again = sorted(tuple(r) for r in JOBS["monthly_sales_report"](spark, sf001).collect())
    assert first == again
    assert len({r[0] for r in first}) == len(first)


def test_upsert_batches_keep_latest_row_per_order(spark, sf001):
    trips = clean_trips(Sources(spark, sf001).courier_trips())
    name = "trips_batches_check"
    first = trips.where(F.col("order_id") % 2 == 0)
    # The second batch changes every trip it carries, so its version must win.
    second = trips.where(F.col("order_id") % 4 == 0).withColumn(
        "cancellation", F.lit("Customer Cancellation"))
    third = trips.where(F.col("order_id") % 2 == 1)
    for batch in (first, second, third):
        state = upsert_trips(spark, batch, "trip_state", name)
    rows = {r.order_id: r for r in state.collect()}
    assert len(rows) == trips.select("order_id").distinct().count()
    assert all(rows[r.order_id].cancellation == "Customer Cancellation"
               for r in second.select("order_id").collect())
    again = upsert_trips(spark, third, "trip_state", name)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, state.collect()),
                                                                   key=repr)


def test_report_rerun_keeps_months_it_does_not_recompute(spark, sf001):
    from plateflow.jobs.maintenance import REPORT_SCHEMA, write_monthly_sales_report
    from plateflow.plans import loyalty as plan

    s = Sources(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "monthly")
    full = plan.monthly_sales(s.purchases(), s.menu(), s.memberships())
    write_monthly_sales_report(full, path)
    january = s.purchases().where(F.col("order_date").between("2021-01-01", "2021-01-31"))
    # Rerun for January on only its first week: January is replaced, the rest stays.
    first_week = january.where(F.col("order_date") <= "2021-01-07")
    write_monthly_sales_report(plan.monthly_sales(first_week, s.menu(), s.memberships()), path)
    stored = {str(r.month_start): r.purchases
              for r in spark.read.schema(REPORT_SCHEMA).parquet(path).collect()}
    expected = {str(r.month_start): r.purchases for r in full.collect()}
    assert stored["2021-01-01"] == first_week.join(s.menu(), "product_id").count()
    assert {k: v for k, v in stored.items() if k != "2021-01-01"} == \
        {k: v for k, v in expected.items() if k != "2021-01-01"}


def test_published_table_is_found_again_after_the_catalog_forgets_it(spark, sf001):
    from plateflow.sources.catalog import publish, read_published

    df = Sources(spark, sf001).menu()
    publish(spark, df, "restart_check", "menu")
    newest = df.where(F.col("price") > 10)
    publish(spark, newest, "restart_check", "menu")
    spark.sql("DROP TABLE restart_check.menu")
    again = read_published(spark, "restart_check", "menu")
    assert sorted(map(tuple, again.collect()), key=repr) == \
        sorted(map(tuple, newest.collect()), key=repr)


def test_trip_quarantine_holds_exactly_the_unparseable_rows(spark, odd_dir):
    from plateflow.plans import feeds_sql as q
    from tests.oracle import duckdb_rows

    JOBS["clean_courier_trips"](spark, odd_dir)
    stored = spark.table("delivery.trips_quarantine").select(
        "order_id", "courier_id", "pickup_time", "distance", "duration", "cancellation")
    sql = f"""
    SELECT order_id, courier_id, pickup_time, distance, duration, cancellation
    FROM ({q.DISTINCT_TRIPS})
    WHERE (NOT {q.missing('pickup_time')} AND ({q.PICKUP}) IS NULL)
       OR (NOT {q.missing('distance')} AND ({q.DISTANCE}) IS NULL)
       OR (NOT {q.missing('duration')} AND ({q.DURATION}) IS NULL)
    """
    _, expected = duckdb_rows(odd_dir, sql)
    assert expected
    ok, why = same_rows([tuple(r) for r in stored.collect()], expected)
    assert ok, why


def test_delivery_metrics_share_one_table_until_the_feeds_change(spark, tmp_path):
    from plateflow.sources.catalog import namespace_path

    def versions():
        folder = os.path.join(namespace_path(spark, "delivery"), "delivered_lines")
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    def order(number):
        # Made-up orders of one customer, each picked up after ten minutes.
        lines = spark.sql(f"SELECT {number}L AS order_id, 7L AS customer_id, 1L AS pizza_id, '' AS exclusions, "
                          "'2' AS extras, TIMESTAMP_NTZ'2021-01-01 10:00:00' AS order_time")
        trips = spark.sql(f"SELECT {number}L AS order_id, 3L AS courier_id, '2021-01-01 10:10:00' AS pickup_time, "
                          "'4km' AS distance, '9 mins' AS duration, '' AS cancellation")
        lines.write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
        trips.write.mode("append").parquet(str(tmp_path / "courier_trips.parquet"))

    before = versions()
    for count in (1, 2):
        order(count)
        assert [tuple(r) for r in JOBS["modification_counts"](spark, str(tmp_path)).collect()] == [(7, "", "2", 0, count)]
        assert JOBS["avg_pickup_minutes"](spark, str(tmp_path)).collect()[0].avg_minutes == 10
        assert JOBS["fully_modified_items"](spark, str(tmp_path)).collect()[0].item_count == 0
        assert len(versions() - before) == count
