"""Results on the small seed tables, worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from plateflow.catalog import JOBS
from tests.seed_tables import SEED, write_tables

D = dt.date


@pytest.fixture(scope="module")
def seed_dir(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="seed-"), SEED)


def rows(spark, seed_dir, name):
    return [tuple(r) for r in JOBS[name](spark, seed_dir).collect()]


def unordered(spark, seed_dir, name):
    return sorted(rows(spark, seed_dir, name), key=repr)


def test_spend_visits_and_firsts(spark, seed_dir):
    assert unordered(spark, seed_dir, "customer_spend") == [("A", 76), ("B", 74), ("C", 36)]
    assert unordered(spark, seed_dir, "customer_visit_days") == [("A", 4), ("B", 6), ("C", 2)]
    first = D(2021, 1, 1)
    assert unordered(spark, seed_dir, "first_purchase") == sorted(
        [("A", "sushi", first), ("A", "curry", first), ("B", "curry", first),
         ("C", "ramen", first), ("C", "ramen", first)], key=repr)
    assert rows(spark, seed_dir, "best_selling_product") == [("ramen", 8)]
    # B bought three dishes twice each: the tie goes to the smallest name.
    assert unordered(spark, seed_dir, "customer_favourite") == [
        ("curry", "B"), ("ramen", "A"), ("ramen", "C")]


def test_purchases_around_joining(spark, seed_dir):
    assert unordered(spark, seed_dir, "first_purchase_after_joining") == [
        ("A", D(2021, 1, 7), D(2021, 1, 10), "ramen", 1, 1),
        ("B", D(2021, 1, 9), D(2021, 1, 11), "sushi", 1, 1)]
    assert unordered(spark, seed_dir, "last_purchase_before_joining") == [
        ("A", D(2021, 1, 7), D(2021, 1, 1), "curry", 1, 1),
        ("A", D(2021, 1, 7), D(2021, 1, 1), "sushi", 1, 2),
        ("B", D(2021, 1, 9), D(2021, 1, 4), "sushi", 1, 1)]
    assert unordered(spark, seed_dir, "pre_membership_totals") == [
        ("A", "curry", 25, 2), ("B", "curry", 40, 3)]


def test_points(spark, seed_dir):
    assert unordered(spark, seed_dir, "loyalty_points") == [("A", 860), ("B", 940), ("C", 360)]
    assert rows(spark, seed_dir, "promo_points") == [("A", 1370), ("B", 820)]


def test_membership_flags_and_ranks(spark, seed_dir):
    flags = rows(spark, seed_dir, "membership_flag")
    by_buyer = {}
    for cid, date, name, price, member in flags:
        by_buyer.setdefault(cid, []).append((date, -price, member))
    assert "".join(m for _, _, m in sorted(by_buyer["A"])) == "NNYYYY"
    assert "".join(m for _, _, m in sorted(by_buyer["B"])) == "NNNYYY"
    assert "".join(m for _, _, m in sorted(by_buyer[None])) == "NNN"

    def ranks(name):
        out = {}
        for cid, date, pname, price, member, rnk in rows(spark, seed_dir, name):
            out.setdefault(cid, []).append((date, -price, rnk))
        return {c: [r for _, _, r in sorted(v, key=lambda t: (t[0], t[1]))]
                for c, v in out.items()}

    member = ranks("member_purchase_rank")
    assert member["A"] == [None, None, 1, 2, 3, 3]
    assert member["B"] == [None, None, None, 1, 2, 3]
    assert member["C"] == [None, None, None]
    lifetime = ranks("member_lifetime_rank")
    assert lifetime["A"] == [None, None, 3, 4, 5, 5]
    assert lifetime["B"] == [None, None, None, 4, 5, 6]


def test_cleaning(spark, seed_dir):
    lines = JOBS["clean_order_lines"](spark, seed_dir).collect()
    assert len(lines) == 14
    assert sum(r.exclusions != "" for r in lines) == 5
    assert sum(r.extras != "" for r in lines) == 4
    trips = sorted(JOBS["clean_courier_trips"](spark, seed_dir).collect(), key=lambda r: r.order_id)
    assert [None if r.distance is None else int(r.distance) for r in trips] == \
        [20, 20, 13, 23, 10, None, 25, 23, None, 10]
    assert [r.duration for r in trips] == [32, 27, 20, 40, 15, None, 25, 15, None, 10]
    delivered = JOBS["delivered_lines"](spark, seed_dir).collect()
    assert len(delivered) == 12 and {r.order_id for r in delivered} == set(range(1, 11)) - {6, 9}


def test_order_metrics(spark, seed_dir):
    assert rows(spark, seed_dir, "items_ordered") == [(14,)]
    assert rows(spark, seed_dir, "unique_orders") == [(10,)]
    assert unordered(spark, seed_dir, "deliveries_per_courier") == [(1, 4), (2, 3), (3, 1)]
    assert unordered(spark, seed_dir, "delivered_by_pizza") == [("Meatlovers", 9),
                                                               ("Vegetarian", 3)]
    assert unordered(spark, seed_dir, "ordered_by_pizza") == [(1, 10), (2, 4)]
    assert rows(spark, seed_dir, "max_order_size") == [(3,)]
    assert rows(spark, seed_dir, "largest_delivered_order") == [(4, 3)]
    assert unordered(spark, seed_dir, "modification_counts") == sorted([
        (101, "", "", 2, 0), (102, "", "", 3, 0), (103, "4", "", 0, 3), (104, "", "", 1, 2),
        (105, "", "1", 0, 1)], key=repr)
    assert rows(spark, seed_dir, "fully_modified_items") == [(104, 1)]
    assert rows(spark, seed_dir, "volume_by_hour") == [(11, 1), (13, 3), (18, 3), (19, 1),
                                                       (21, 3), (23, 3)]
    assert rows(spark, seed_dir, "volume_by_weekday") == [
        (4, "Wednesday", 5), (5, "Thursday", 3), (6, "Friday", 1), (7, "Saturday", 5)]


def test_courier_metrics(spark, seed_dir):
    assert unordered(spark, seed_dir, "weekly_signups") == [(1, 2), (2, 1), (3, 1)]
    pickup = dict(rows(spark, seed_dir, "avg_pickup_minutes"))
    assert pickup[1] == pytest.approx(46 / 3) and pickup[2] == pytest.approx(23.4)
    assert pickup[3] == pytest.approx(10)
    assert unordered(spark, seed_dir, "prep_time_by_order_size") == [(1, 12.0), (2, 18.0),
                                                                    (3, 29.0)]
    distance = dict(rows(spark, seed_dir, "avg_distance_per_customer"))
    assert distance == pytest.approx({101: 20.0, 102: 49 / 3, 103: 23.0, 104: 10.0, 105: 25.0})
    assert rows(spark, seed_dir, "delivery_duration_range") == [(30,)]
    assert rows(spark, seed_dir, "delivery_speed") == [
        (1, 1, 37.5), (1, 3, 39.0), (1, 2, 44.4444), (1, 10, 60.0), (2, 4, 34.5), (2, 7, 60.0),
        (2, 8, 92.0), (3, 5, 40.0)]
    assert unordered(spark, seed_dir, "delivery_success_rate") == [(1, 100), (2, 75), (3, 50)]


def test_catalogue_jobs(spark, seed_dir):
    recipes = {r.pizza_id: (r.topping_names, r.topping_count)
               for r in JOBS["recipe_ingredients"](spark, seed_dir).collect()}
    assert recipes[1] == ("BBQ Sauce, Bacon, Beef, Cheese, Chicken, Mushrooms, Pepperoni, "
                          "Salami", 8)
    usage = {r.topping_name: r.times_used for r in JOBS["topping_usage"](spark, seed_dir).collect()}
    # 9 delivered Meatlovers (2 without cheese) and 3 Vegetarians (1 without cheese),
    # plus extras: bacon on orders 5, 7 and 10, cheese on order 10.
    assert usage["Cheese"] == 9 - 2 + 3 - 1 + 1
    assert usage["Bacon"] == 9 + 3
    assert usage["Onions"] == 3


def test_labels_and_topping_modifications(spark, seed_dir):
    labels = {(r.order_id, r.label) for r in JOBS["order_item_labels"](spark, seed_dir).collect()}
    assert (10, "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese") in labels
    assert (9, "Meatlovers - Exclude Cheese - Extra Bacon, Chicken") in labels
    assert (1, "Meatlovers") in labels
    mods = {r.topping_name: (r.times_excluded, r.times_added)
            for r in JOBS["topping_modification_counts"](spark, seed_dir).collect()}
    assert mods["Cheese"] == (4, 1)
    assert mods["Bacon"] == (0, 4)
    assert mods["Onions"] == (0, 0)
