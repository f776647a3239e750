"""Relations that must hold between the results of different jobs."""

from __future__ import annotations

from plateflow.catalog import JOBS


def total(spark, folder, name, column):
    return sum(getattr(r, column) or 0 for r in JOBS[name](spark, folder).collect())


def test_pizza_counts_agree(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        items = JOBS["items_ordered"](spark, folder).first().item_count
        for name in ("ordered_by_pizza", "volume_by_hour", "volume_by_weekday",
                     "weekday_hour_heatmap"):
            assert total(spark, folder, name, "item_count") == items, name


def test_monthly_points_agree_with_month_and_balance(spark, sf001):
    monthly = JOBS["monthly_member_points"](spark, sf001).collect()
    january = {r.customer_id: r.points for r in monthly if str(r.month_start) == "2021-01-01"}
    promo = {r.customer_id: r.points for r in JOBS["promo_points"](spark, sf001).collect()}
    assert january == promo
    upto = {}
    for r in monthly:
        if str(r.month_start) <= "2021-01-01" and r.points is not None:
            upto[r.customer_id] = upto.get(r.customer_id, 0) + r.points
    balance = {r.customer_id: r.points
               for r in JOBS["points_balance_at_month_end"](spark, sf001).collect()}
    assert {k: v for k, v in balance.items() if v is not None} == upto


def test_modification_counts_cover_delivered_lines(spark, sf001):
    counts = JOBS["modification_counts"](spark, sf001).collect()
    delivered = JOBS["delivered_lines"](spark, sf001).count()
    assert sum(r.not_changed + r.changed for r in counts) == delivered


def test_cohort_first_months_count_each_customer_once(spark, sf001):
    rows = JOBS["customer_order_cohorts"](spark, sf001).collect()
    profile = JOBS["customer_delivery_profile"](spark, sf001).count()
    assert sum(r.customers for r in rows if r.months_since == 0) == profile


def test_live_counts_match_scorecard(spark, sf001):
    live = {r.courier_id: r.picked_up for r in JOBS["stream_courier_live_counts"](spark, sf001)
            .collect()}
    for r in JOBS["courier_scorecard"](spark, sf001).collect():
        assert live.get(r.courier_id, 0) == r.delivered


def test_alternative_formulations_agree(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        scored = sorted(map(tuple, JOBS["loyalty_points"](spark, folder).collect()), key=repr)
        inline = sorted(map(tuple, JOBS["loyalty_points_inline"](spark, folder).collect()),
                        key=repr)
        assert scored == inline
        direct = sorted(map(tuple, JOBS["modification_counts"](spark, folder).collect()), key=repr)
        via_view = sorted(map(tuple, JOBS["modification_counts_view"](spark, folder).collect()),
                          key=repr)
        assert direct == via_view
