"""Building blocks of the delivery analytics: cleaning the feeds and per-order facts.

An order line is one pizza: identical lines are quantities and are kept.
A courier trip row sent twice is one trip, so cleaned trips are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.text import (bad_value, blank_if_missing, parse_distance_exact,
                                      parse_distance_km, parse_duration_min, parse_pickup)

TRIP_COLUMNS = ["order_id", "courier_id", "pickup_time", "distance", "duration", "cancellation"]
LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]

# Rows of the feeds that one task sums or collapses by order.
ROWS_PER_TASK = 1 << 19


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with every missing modification spelled ''; all rows kept.

    A single projection: no shuffle, and cleaning twice changes nothing.
    """
    return order_lines.select("order_id", "customer_id", "pizza_id",
                              blank_if_missing("exclusions").alias("exclusions"),
                              blank_if_missing("extras").alias("extras"),
                              "order_time")


def clean_trip_columns(guard: Column | None = None) -> list[Column]:
    """The cleaned, typed trip columns computed from raw trip text.

    ``guard`` (a condition that always holds) ties the parsed values to a
    column of its own choosing; see ``grouped_trips``.
    """
    def tied(c: Column) -> Column:
        return c if guard is None else F.when(guard, c)
    return [F.col("order_id"), F.col("courier_id"),
            tied(parse_pickup("pickup_time")).alias("pickup_time"),
            tied(parse_distance_km("distance")).alias("distance"),
            tied(parse_duration_min("duration")).alias("duration"),
            tied(blank_if_missing("cancellation")).alias("cancellation")]


def deal_by_order(rows: DataFrame, count: int) -> DataFrame:
    """Rows dealt by order, to more tasks the more rows there are.

    ``count`` is about the number of rows.  A sum by order holds a task's orders
    in memory, so a fixed number of tasks would need ever larger ones.
    """
    if count <= ROWS_PER_TASK:
        return rows.repartition("order_id")
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, -(-count // ROWS_PER_TASK)), "order_id")


def _by_order(courier_trips: DataFrame) -> DataFrame:
    # Counting reads only the footers of Parquet files.
    return deal_by_order(courier_trips.select(*TRIP_COLUMNS), courier_trips.count())


def grouped_trips(courier_trips: DataFrame) -> DataFrame:
    """Distinct raw trips with ``copies``, the number of identical rows received.

    Few trips are resent, so collapsing them before the shuffle would only hold
    almost every trip in memory.  Trips are dealt by order instead: identical
    rows meet, and a join or a sum by order needs no further shuffle.
    """
    return _by_order(courier_trips).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Parsed values read the grouped row through its copy count.  Catalyst then
# keeps filters on parsed values (picked up, has a distance) above the
# deduplication, so each distinct trip is parsed once, after the shuffle,
# rather than once per raw row before it and again after it.
def after_dedup() -> Column:
    """Condition tying parsed trip values to the grouped row (always true)."""
    return F.col("copies") > 0


def distinct_trips(courier_trips: DataFrame) -> DataFrame:
    """Raw trip rows with identical resends collapsed to one."""
    return _by_order(courier_trips).distinct()


def clean_trips(courier_trips: DataFrame) -> DataFrame:
    """Distinct trips with sentinels as NULL, units stripped and values typed.

    pickup_time becomes timestamp_ntz, distance whole kilometres as
    decimal(10,0) and duration whole minutes as int, each rounded half away
    from zero; a missing cancellation becomes ''.  Values that do not parse
    become NULL and the row stays; ``parse_failures`` names the fields that failed.
    """
    return grouped_trips(courier_trips).select(*clean_trip_columns(after_dedup()))


def parse_failures() -> Column:
    """Names of the raw trip fields present but unparseable ([] when all parse)."""
    return F.array_compact(F.array(
        F.when(bad_value("pickup_time", parse_pickup("pickup_time")), F.lit("pickup_time")),
        F.when(bad_value("distance", parse_distance_km("distance")), F.lit("distance")),
        F.when(bad_value("duration", parse_duration_min("duration")), F.lit("duration"))))


def trips_with_exact_distance(courier_trips: DataFrame) -> DataFrame:
    """Cleaned trips plus ``distance_km``: the distance with its fraction kept, as a double."""
    return grouped_trips(courier_trips).select(
        *clean_trip_columns(after_dedup()),
        F.when(after_dedup(), parse_distance_exact("distance")).alias("distance_km"))


def delivered(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Cleaned lines joined to cleaned trips of the same order that were picked up.

    A cancelled trip that still shows a pickup counts.  Both sides are large
    and keyed by order_id, so this is a shuffled equi-join on order_id (no
    broadcast: trips grow with the data); tables bucketed by order_id join
    without a shuffle.
    """
    picked = trips.where(F.col("pickup_time").isNotNull())
    return (lines.join(picked, "order_id")
            .select("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time",
                    "courier_id", "pickup_time", "distance", "duration", "cancellation"))


def picked_up_raw(courier_trips: DataFrame) -> DataFrame:
    """Distinct raw trips picked up by the raw test: pickup text not NULL and not 'null' in any case."""
    pickup = F.col("pickup_time")
    return distinct_trips(courier_trips).where(pickup.isNotNull() & (F.lower(pickup) != "null"))


def orders_with_trips(order_lines: DataFrame, courier_trips: DataFrame) -> DataFrame:
    """One row per order with lines: first order time, pizzas, lines, and the facts of its trips.

    pizzas counts non-NULL pizza ids.  delivered, cancelled and duration_total
    are NULL without a trip.  Lines and trips run into one sum by order, which
    holds one row per order where a join would hold and sort both sides.  They
    are dealt by order before the sum: an order has few rows, so summing each
    file first would only hold almost all of its orders in memory.
    """
    lines = order_lines.select("order_id", "order_time", F.col("pizza_id").isNotNull().cast("int").alias("pizza"),
                               F.lit(1).alias("line"))
    known = clean_trips(courier_trips).where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("pickup_time").isNotNull().alias("delivered"), (F.col("cancellation") != "").alias("cancelled"),
        "duration")
    facts = deal_by_order(lines.unionByName(known, allowMissingColumns=True), order_lines.count() + courier_trips.count())
    return facts.groupBy("order_id").agg(
        F.min("order_time").alias("first_time"), F.sum("pizza").alias("pizzas"), F.sum("line").alias("line_count"),
        F.max("delivered").alias("delivered"), F.max("cancelled").alias("cancelled"),
        F.sum("duration").alias("duration_total"), F.count("duration").alias("duration_count")).where("line_count > 0")


def is_modified(c) -> Column:
    """A cleaned modification list that is not empty."""
    return (F.col(c) if isinstance(c, str) else c) != ""

