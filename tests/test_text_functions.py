"""Cleaning expressions on every spelling the feeds use, plus malformed values.

The malformed values ('20kmkm', 'about 20', '2020-02-30 ...') are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plateflow.functions.numbers import rounded_percent
from plateflow.functions.text import (blank_if_missing, id_array, is_id_list, parse_distance_exact,
                                      parse_distance_km, parse_duration_min, parse_pickup)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_text_becomes_empty(spark):
    values = [None, "", "  ", "null", "NULL", "Null", " null ", "4", "2, 6", "nullable"]
    assert one_column(spark, values, blank_if_missing) == \
        ["", "", "", "", "", "", "", "4", "2, 6", "nullable"]


def test_distance_spellings(spark):
    values = ["20km", "13.4km", "23.4", "23.4 km", "5.0KM", "7 Km", "2.5", "-2.5", "null", None,
              "", "n/a", "3 miles", "20kmkm", ".5"]
    assert one_column(spark, values, parse_distance_km) == [
        Decimal(20), Decimal(13), Decimal(23), Decimal(23), Decimal(5), Decimal(7), Decimal(3),
        Decimal(-3), None, None, None, None, None, None, Decimal(1)]
    assert one_column(spark, ["13.4km", "23.4 km", "n/a"], parse_distance_exact) == \
        [Decimal("13.4"), Decimal("23.4"), None]


def test_duration_spellings(spark):
    values = ["32 minutes", "20 mins", "40", "25mins", "15 minute", "10minutes", "9 MINS", "12min",
              "0", "12.5 mins", "about 20", "null", None]
    assert one_column(spark, values, parse_duration_min) == [
        32, 20, 40, 25, 15, 10, 9, 12, 0, 13, None, None, None]


def test_pickup_text(spark):
    values = ["2020-01-01 18:15:34", " 2020-01-01 18:15:34 ", "pending", "null", None,
              "2020-02-30 10:00:00", "2020-01-01T18:15:34"]
    assert one_column(spark, values, parse_pickup) == [
        dt.datetime(2020, 1, 1, 18, 15, 34), dt.datetime(2020, 1, 1, 18, 15, 34), None, None, None,
        None, None]


def test_id_lists(spark):
    values = ["3", "2, 7", "4,9,12", " 1 , 5 ", "1, 1", "", None, "x", "1;2", "1, x"]
    assert one_column(spark, values, is_id_list) == [
        True, True, True, True, True, False, None, False, False, False]
    assert one_column(spark, values, id_array) == [
        [3], [2, 7], [4, 9, 12], [1, 5], [1], [], [], [], [], [1]]


def test_rounded_percent_ties(spark):
    df = spark.createDataFrame([(5, 8), (57, 800), (1, 3), (0, 4), (3, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_percent("n", "d")).collect()]
    # 62.5 rounds up to 63; 7.125 to 7; 33.3 to 33; a zero denominator gives NULL.
    assert got == [63, 7, 33, 0, None]


def test_weekday_names_follow_dayofweek(spark):
    from plateflow.functions.calendar import weekday_name
    df = spark.range(14).select(F.date_add(F.lit("2021-01-03").cast("date"), F.col("id").cast("int"))
                                .alias("d"))
    rows = df.select(weekday_name(F.dayofweek("d")), F.date_format("d", "EEEE")).collect()
    assert all(a == b for a, b in rows)
