"""Physical plans: no Python per row, no cartesian products, filters reach the scan."""

from __future__ import annotations

import pytest

from plateflow.catalog import JOBS


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark, sf001):
    text = plan_text(JOBS["promo_points"](spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in text


def test_cleaning_lines_needs_no_shuffle(spark, sf001):
    from plateflow.operators.delivery import clean_lines
    from plateflow.sources import Sources
    assert "Exchange" not in plan_text(clean_lines(Sources(spark, sf001).order_lines()))


def test_trips_are_shuffled_once_for_work_by_order(spark, sf001):
    from plateflow.operators.delivery import clean_trips
    from plateflow.sources import Sources
    trips = clean_trips(Sources(spark, sf001).courier_trips())
    assert plan_text(trips.groupBy("order_id").count()).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["daily_delivery_summary", "order_size_distribution", "largest_delivered_order"])
def test_order_facts_need_no_join(spark, sf001, name):
    assert "Join" not in plan_text(JOBS[name](spark, sf001))


def test_tasks_by_order_grow_in_number_with_the_feeds(spark, sf001, monkeypatch):
    from plateflow.operators import delivery
    from plateflow.sources import Sources
    s = Sources(spark, sf001)
    monkeypatch.setattr(delivery, "ROWS_PER_TASK", 1000, raising=False)
    trips, lines = s.courier_trips().count(), s.order_lines().count()
    text = plan_text(delivery.orders_with_trips(s.order_lines(), s.courier_trips()))
    assert text.count("Exchange") == 2
    for rows in (trips, trips + lines):
        assert f", {-(-rows // 1000)}), REPARTITION_BY_NUM" in text


def test_sessions_are_stitched_without_a_join(spark, sf001):
    assert "Join" not in plan_text(JOBS["stream_order_sessions"](spark, sf001))


def test_projection_is_pruned_at_the_scan(spark, sf001):
    text = plan_text(JOBS["weekly_signups"](spark, sf001))
    assert "ReadSchema: struct<registration_date:date>" in text


@pytest.mark.parametrize("name", ["stream_hourly_item_volume",
                                  "customer_delivery_profile", "courier_activation",
                                  "stream_order_sessions", "clean_courier_trips"])
def test_times_stay_wall_clock(spark, sf001, name):
    from pyspark.sql.types import TimestampType
    fields = JOBS[name](spark, sf001).schema.fields
    assert not [f.name for f in fields if isinstance(f.dataType, TimestampType)]

