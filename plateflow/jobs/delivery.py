"""Delivery-service jobs over ``order_lines``, ``courier_trips``, ``couriers`` and the
pizza catalogue.  Publishing jobs write into the ``delivery`` namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators.delivery import (TRIP_COLUMNS, after_dedup, clean_lines,
                                          clean_trip_columns, clean_trips, delivered,
                                          grouped_trips, parse_failures)
from plateflow.plans import couriers as courier_plan
from plateflow.plans import operations
from plateflow.plans import orders as order_plan
from plateflow.plans import quality
from plateflow.sources import Sources
from plateflow.sources.catalog import files_state, publish, read_state
from plateflow.sources.reader import source_path

NAMESPACE = "delivery"


# Preparation and validation ---------------------------------------------------------------

def clean_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild table ``delivery.lines`` from the raw order feed and return it."""
    lines = quality.cleaned_order_lines(Sources(spark, source_dir).order_lines())
    return publish(spark, lines, NAMESPACE, "lines")


def clean_courier_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild table ``delivery.trips`` from the raw courier feed, quarantining raw rows
    with unparseable values in ``delivery.trips_quarantine``; return the trips table.

    Each distinct raw trip is parsed once into a log row holding the cleaned
    values, the raw text and the failed fields.  The log is published as
    ``delivery.trips_log`` and both tables are written from it.
    """
    raw = Sources(spark, source_dir).courier_trips()
    parsed = grouped_trips(raw).select(
        *clean_trip_columns(after_dedup()), F.struct(*[F.col(c) for c in TRIP_COLUMNS]).alias("raw"),
        F.when(after_dedup(), parse_failures()).alias("failed"))
    log = publish(spark, parsed, NAMESPACE, "trips_log")
    publish(spark, log.where(F.size("failed") > 0).select("raw.*", "failed"), NAMESPACE, "trips_quarantine")
    return publish(spark, log.select(*TRIP_COLUMNS), NAMESPACE, "trips")


def _join_delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return delivered(clean_lines(s.order_lines()), clean_trips(s.courier_trips()))


def _feeds_state(spark: SparkSession, source_dir: str) -> str:
    return files_state(spark, [source_path(source_dir, name) for name in ("order_lines", "courier_trips")])


def delivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish table ``delivery.delivered_lines`` (and a session view of that name)."""
    state = _feeds_state(spark, source_dir)
    table = publish(spark, _join_delivered(spark, source_dir), NAMESPACE, "delivered_lines", state=state)
    table.createOrReplaceTempView("delivered_lines")
    return table


def _delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published delivered lines of the feeds as they are now.

    The feeds are cleaned and joined once for all metrics: the first metric
    after a change of their files publishes the table, the others read it.
    """
    state = _feeds_state(spark, source_dir)
    stored = read_state(spark, NAMESPACE, "delivered_lines", state)
    return delivered_lines(spark, source_dir) if stored is None else stored


def validate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine raw order lines breaking a rule; return rows per rule."""
    s = Sources(spark, source_dir)
    bad = quality.order_line_violations(s.order_lines(), s.pizza_types(), s.toppings())
    stored = publish(spark, bad, NAMESPACE, "order_lines_quarantine")
    return quality.rule_counts(spark, stored, quality.ORDER_LINE_RULES)


def validate_courier_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine raw courier trips breaking a rule; return rows per rule."""
    s = Sources(spark, source_dir)
    bad = quality.courier_trip_violations(s.courier_trips(), s.order_lines(), s.couriers())
    stored = publish(spark, bad, NAMESPACE, "courier_trips_quarantine")
    return quality.rule_counts(spark, stored, quality.COURIER_TRIP_RULES,
                               weights={"repeated_row": F.col("copies") - 1})


def publish_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish table ``delivery.order_facts``: one row per order with its size, timeline and outcome."""
    s = Sources(spark, source_dir)
    return publish(spark, operations.order_outcomes(s.order_lines(), s.courier_trips()), NAMESPACE, "order_facts")


# Order metrics ------------------------------------------------------------------------------

def items_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered, cancelled orders included."""
    return order_plan.items_ordered(Sources(spark, source_dir).order_lines())


def unique_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer orders."""
    return order_plan.unique_orders(Sources(spark, source_dir).order_lines())


def deliveries_per_courier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picked-up orders per courier from the raw pickup text."""
    return order_plan.deliveries_per_courier(Sources(spark, source_dir).courier_trips())


def delivered_by_pizza(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas per pizza name."""
    s = Sources(spark, source_dir)
    return order_plan.delivered_by_pizza(s.courier_trips(), s.order_lines(), s.pizza_types())


def ordered_by_pizza(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered per pizza id."""
    return order_plan.ordered_by_pizza(Sources(spark, source_dir).order_lines())


def customer_pizza_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas per customer and pizza name."""
    s = Sources(spark, source_dir)
    return order_plan.customer_pizza_mix(s.order_lines(), s.pizza_types())


def max_order_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most pizzas in one order."""
    return order_plan.max_order_size(Sources(spark, source_dir).order_lines())


def largest_delivered_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The picked-up order with most pizzas."""
    s = Sources(spark, source_dir)
    return order_plan.largest_delivered_order(s.order_lines(), s.courier_trips(), k=1)


def modification_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas per customer with and without changes."""
    return order_plan.modification_counts(_delivered(spark, source_dir))


def modification_counts_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modification counts read through the ``delivered_lines`` session view.

    The view is lazy, like a SQL view: Catalyst inlines the cleaning and the
    join into the plan, and nothing is written.
    """
    _join_delivered(spark, source_dir).createOrReplaceTempView("delivered_lines")
    return order_plan.modification_counts(spark.table("delivered_lines"))


def fully_modified_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered pizzas with both an exclusion and an extra."""
    return order_plan.fully_modified_items(_delivered(spark, source_dir))


def volume_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered per hour of day."""
    return order_plan.volume_by_hour(clean_lines(Sources(spark, source_dir).order_lines()))


def volume_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pizzas ordered per weekday."""
    return order_plan.volume_by_weekday(clean_lines(Sources(spark, source_dir).order_lines()))


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and pizzas per weekday and hour."""
    return order_plan.weekday_hour_heatmap(Sources(spark, source_dir).order_lines())


def daily_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order day: orders, pizzas, deliveries, cancellations, mean duration."""
    s = Sources(spark, source_dir)
    return order_plan.daily_delivery_summary(s.order_lines(), s.courier_trips())


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How orders of each size fare."""
    s = Sources(spark, source_dir)
    return order_plan.order_size_distribution(s.order_lines(), s.courier_trips())


def customer_order_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention by first-order month."""
    return order_plan.customer_order_cohorts(Sources(spark, source_dir).order_lines())


def pizza_modification_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each pizza is modified."""
    s = Sources(spark, source_dir)
    return order_plan.pizza_modification_rates(s.order_lines(), s.pizza_types())


def topping_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toppings used on delivered pizzas."""
    s = Sources(spark, source_dir)
    return order_plan.topping_usage(_delivered(spark, source_dir), s.pizza_recipes(), s.toppings())


def recipe_ingredients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recipe with topping names."""
    s = Sources(spark, source_dir)
    return order_plan.recipe_ingredients(s.pizza_recipes(), s.pizza_types(), s.toppings())


def customer_delivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivery customer."""
    s = Sources(spark, source_dir)
    return order_plan.customer_delivery_profile(s.order_lines(), s.courier_trips())


# Courier and delivery metrics -----------------------------------------------------------------

def weekly_signups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier registrations per week from 2021-01-01."""
    return courier_plan.weekly_signups(Sources(spark, source_dir).couriers(), "2021-01-01")


def signups_by_calendar_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courier registrations per Sunday-based week of the year."""
    return courier_plan.signups_by_calendar_week(Sources(spark, source_dir).couriers())


def avg_pickup_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean minutes from order to pickup per courier."""
    return courier_plan.avg_pickup_minutes(_delivered(spark, source_dir))


def prep_time_by_order_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean pickup minutes per order size."""
    return courier_plan.prep_time_by_order_size(_delivered(spark, source_dir))


def prep_time_size_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation and slope of pickup minutes on order size."""
    return courier_plan.prep_time_size_correlation(_delivered(spark, source_dir))


def avg_distance_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery distance per customer."""
    return courier_plan.avg_distance_per_customer(_delivered(spark, source_dir))


def delivery_duration_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest minus shortest trip duration."""
    return courier_plan.delivery_duration_range(
        clean_trips(Sources(spark, source_dir).courier_trips()))


def delivery_speed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean speed per courier and order."""
    return courier_plan.delivery_speed(clean_trips(Sources(spark, source_dir).courier_trips()))


def delivery_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each courier's trips that have a distance."""
    return courier_plan.delivery_success_rate(
        clean_trips(Sources(spark, source_dir).courier_trips()))


def courier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per registered courier."""
    s = Sources(spark, source_dir)
    return courier_plan.courier_scorecard(s.couriers(), s.courier_trips(), s.order_lines())


def cancellation_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled orders per month and cause."""
    s = Sources(spark, source_dir)
    return courier_plan.cancellation_breakdown(s.courier_trips(), s.order_lines())


def courier_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """First pickup relative to registration per courier."""
    s = Sources(spark, source_dir)
    return courier_plan.courier_activation(s.couriers(), s.courier_trips())


def speed_trend_by_courier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trend of trip speed over each courier's deliveries."""
    return courier_plan.speed_trend_by_courier(
        clean_trips(Sources(spark, source_dir).courier_trips()))


def delivery_duration_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier linear model of minutes from distance."""
    return courier_plan.delivery_duration_fit(Sources(spark, source_dir).courier_trips())


def approx_pickup_minutes_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of pickup minutes per courier."""
    s = Sources(spark, source_dir)
    return courier_plan.approx_pickup_minutes_quantiles(s.courier_trips(), s.order_lines())


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct delivery customers per day."""
    return order_plan.approx_daily_distinct_customers(Sources(spark, source_dir).order_lines())


def topping_modification_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each topping is left off or added as an extra."""
    s = Sources(spark, source_dir)
    return order_plan.topping_modification_counts(s.order_lines(), s.toppings())


def order_item_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """A kitchen-ticket label for every ordered pizza."""
    s = Sources(spark, source_dir)
    return order_plan.order_item_labels(s.order_lines(), s.pizza_types(), s.toppings())


def courier_pay_and_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of delivered pizzas, courier pay and what is left, per pickup day."""
    s = Sources(spark, source_dir)
    return operations.courier_pay_and_revenue(s.order_lines(), s.courier_trips(), s.pizza_prices(),
                                              s.topping_prices())


def courier_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips in progress per courier and clock hour."""
    return operations.courier_hourly_load(Sources(spark, source_dir).courier_trips())


def delivery_promise_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each courier's deliveries took longer than predicted from earlier ones."""
    return operations.delivery_promise_accuracy(Sources(spark, source_dir).courier_trips())
