"""Feeds that grow, repeat or fail: new files are seen, batches are stored once."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from plateflow.catalog import JOBS
from plateflow.functions.calendar import whole_minutes
from plateflow.operators.sessions import sessionize
from plateflow.session import work_path
from plateflow.sources.appending import append_batch, append_missing, read_appended
from plateflow.sources.catalog import publish, read_published

LINES = ("order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, "
         "order_time timestamp_ntz")


def test_new_files_are_seen_within_a_session(spark, tmp_path):
    noon = datetime(2021, 5, 1, 12)
    tables = {
        "order_lines": ([(1, 10, 1, "2", "", noon)], LINES),
        "pizza_types": ([(1, "Meatlovers"), (2, "Vegetarian")], "pizza_id bigint, pizza_name string"),
        "toppings": ([(2, "Beef"), (3, "Cheese")], "topping_id bigint, topping_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    def labels():
        return {(r.order_id, r.label) for r in JOBS["order_item_labels"](spark, str(tmp_path)).collect()}

    def conflicts():
        found = JOBS["validate_order_lines"](spark, str(tmp_path)).collect()
        return {tuple(r)[0]: tuple(r)[-1] for r in found}["order_conflict"]

    assert labels() == {(1, "Meatlovers - Exclude Beef")}
    assert conflicts() == 0
    more = spark.createDataFrame([(1, 11, 2, "", "3", noon)], LINES)
    more.coalesce(1).write.parquet(str(tmp_path / "more"))
    for part in os.listdir(tmp_path / "more"):
        if part.startswith("part-"):
            shutil.copy(tmp_path / "more" / part, tmp_path / "order_lines.parquet")
    assert labels() == {(1, "Meatlovers - Exclude Beef"), (1, "Vegetarian - Extra Cheese")}
    assert conflicts() == 2


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_minutes_ignore_the_session_time_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame(
            [("a", datetime(2021, 3, 14, 1, 50), datetime(2021, 3, 14, 3, 10)),
             ("a", datetime(2021, 3, 14, 3, 10), datetime(2021, 3, 14, 3, 8, 30))],
            "k string, start timestamp_ntz, end timestamp_ntz")
        assert [r[0] for r in times.select(whole_minutes("start", "end")).collect()] == [80, -1]
        sessions = sessionize(times.select("k", F.col("start").alias("t")), "k", "t")
        assert sessions.count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_batches_are_appended_once_and_checked(spark):
    folder = work_path(spark, "test-feeds", os.urandom(4).hex())
    schema = "customer_id string, order_date date, product_id bigint"
    may = spark.createDataFrame([("K1", date(2021, 5, 1), 1)] * 2, schema)
    append_batch(may, "purchases", folder, "2021-05")
    append_batch(may, "purchases", folder, "2021-05")
    undated = spark.createDataFrame([(None, 7, "K2")], "order_date date, product_id bigint, customer_id string")
    append_batch(undated, "purchases", folder, "undated")
    with pytest.raises(ValueError, match="product_id"):
        append_batch(may.withColumn("product_id", F.lit("x")), "purchases", folder, "2021-06")
    stored = sorted(map(tuple, read_appended(spark, "purchases", folder).collect()))
    assert stored == [("K1", date(2021, 5, 1), 1)] * 2 + [("K2", None, 7)]


def test_a_stopped_append_stays_invisible(spark):
    folder = work_path(spark, "test-feeds", os.urandom(4).hex())
    rows = spark.createDataFrame([("K1", date(2021, 5, 1), 1)] * 2, "customer_id string, order_date date, product_id bigint")
    # The stop came after the rows were written and before the batch was recorded.
    rows.write.parquet(f"{folder}/rows/batch_id=2021-05/attempt=stopped")
    assert read_appended(spark, "purchases", folder).count() == 0
    append_batch(rows, "purchases", folder, "2021-05")
    assert read_appended(spark, "purchases", folder).count() == 2


def test_late_rows_are_added_and_nothing_twice(spark):
    folder = work_path(spark, "test-feeds", os.urandom(4).hex())
    schema = "customer_id string, order_date date, product_id bigint"
    month = F.trunc("order_date", "month")
    rows = [("K1", date(2021, 5, 1), 1)] * 3 + [("K2", None, 2), ("K3", date(2021, 6, 9), None)]
    late = [("K1", date(2021, 5, 1), 1), ("K9", date(2021, 5, 30), 4), (None, None, 2)]
    for sent in (rows[:3], rows, rows, rows[::-1] + late, rows[3:4] + late[2:], late[:2] + rows[:3]):
        append_missing(spark.createDataFrame(sent, schema), "purchases", folder, month)
    stored = [tuple(r) for r in read_appended(spark, "purchases", folder).collect()]
    assert sorted(map(str, stored)) == sorted(map(str, rows + late))


def test_every_source_row_is_stored_in_its_month(spark, sf001):
    first = JOBS["append_feed_batches"](spark, sf001).collect()
    again = JOBS["append_feed_batches"](spark, sf001).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    for name in ("purchases", "order_lines"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert sum(r.rows_stored for r in first if r.table_name == name) == rows


def test_a_failed_publish_keeps_the_previous_version(spark):
    name = f"lines_{os.urandom(4).hex()}"
    publish(spark, spark.range(3), "test_publish", name)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark, spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), "test_publish", name)
    assert read_published(spark, "test_publish", name).count() == 3


def test_republishing_switches_the_table_without_dropping_it(spark):
    name = f"lines_{os.urandom(4).hex()}"
    publish(spark, spark.range(3), "test_publish", name)
    created = spark.sql(f"DESCRIBE TABLE EXTENDED test_publish.{name}").where("col_name = 'Created Time'").first()[1]
    assert publish(spark, spark.range(5), "test_publish", name).count() == 5
    assert read_published(spark, "test_publish", name).count() == 5
    assert spark.sql(f"DESCRIBE TABLE EXTENDED test_publish.{name}").where(
        "col_name = 'Created Time'").first()[1] == created
    assert publish(spark, spark.range(2).toDF("other"), "test_publish", name).columns == ["other"]
