"""Approximate queries stay within their stated error against exact brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from plateflow.catalog import JOBS
from plateflow.operators.delivery import clean_trips
from plateflow.operators.loyalty import priced_purchases
from plateflow.sources import Sources


def test_daily_distinct_customers(spark, sf001):
    est = dict(JOBS["approx_daily_distinct_customers"](spark, sf001).collect())
    lines = Sources(spark, sf001).order_lines()
    exact = dict(lines.groupBy(F.to_date("order_time")).agg(F.count_distinct("customer_id"))
                 .collect())
    assert est.keys() == exact.keys()
    errors = []
    for day, n in exact.items():
        assert (est[day] == 0) == (n == 0)
        errors.append(abs(est[day] - n) / n if n else 0.0)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_pickup_quantiles(spark, sf001):
    got = {r.courier_id: r for r in JOBS["approx_pickup_minutes_quantiles"](spark, sf001).collect()}
    s = Sources(spark, sf001)
    firsts = s.order_lines().groupBy("order_id").agg(F.min("order_time").alias("f"))
    minutes = (clean_trips(s.courier_trips()).where(F.col("pickup_time").isNotNull())
               .join(firsts, "order_id")
               .select("courier_id", F.timestamp_diff("MINUTE", "f", "pickup_time").alias("m")))
    per = {}
    for r in minutes.collect():
        per.setdefault(r.courier_id, []).append(r.m)
    assert got.keys() == per.keys()
    for cid, values in per.items():
        values.sort()
        n = len(values)
        assert got[cid].trips == n
        slack = max(1, math.ceil(0.01 * n))
        for q, est in ((0.5, got[cid].p50_minutes), (0.9, got[cid].p90_minutes)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, "estimate must be a value of the courier"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= slack


def test_best_sellers(spark, sf001):
    got = dict(JOBS["approx_best_sellers"](spark, sf001).collect())
    s = Sources(spark, sf001)
    exact = dict(priced_purchases(s.purchases(), s.menu()).groupBy("product_name").count()
                 .collect())
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    assert len(got) <= 10
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total
    for name, n in exact.items():
        if n > tenth + 0.002 * total:
            assert name in got
        if n < tenth - 0.002 * total:
            assert name not in got
