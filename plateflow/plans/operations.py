"""Running the delivery service: order outcomes, pay and revenue, courier load, kept promises.

Trips are distinct cleaned rows of the courier feed.  A fleet account may make
a large share of them, so per-courier results come from partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.calendar import hour_start, whole_minutes
from plateflow.functions.text import id_array
from plateflow.operators.delivery import clean_lines, clean_trips, trips_with_exact_distance
from plateflow.plans import feeds_sql as q


def _finished_at() -> Column:
    """When a trip ended: its pickup plus its whole minutes, NULL if either is missing."""
    return F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))


def order_outcomes(order_lines: DataFrame, courier_trips: DataFrame) -> DataFrame:
    """One row per order of either feed with its size, timeline and outcome.

    An order counts as delivered once a trip picked it up, even if it is also
    marked cancelled.  Orders without lines have no customer, time or pizzas.
    """
    orders = order_lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("ordered_at"),
        F.count("pizza_id").alias("pizzas"))
    outcomes = clean_trips(courier_trips).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("trips"), F.min("pickup_time").alias("picked_up_at"),
        F.max(_finished_at()).alias("delivered_at"), F.max(F.col("cancellation") != "").alias("_cancelled"))
    return orders.join(outcomes, "order_id", "full").select(
        "order_id", "customer_id", "ordered_at", F.coalesce("pizzas", F.lit(0)).alias("pizzas"),
        F.coalesce("trips", F.lit(0)).alias("trips"), "picked_up_at", "delivered_at",
        whole_minutes("ordered_at", "delivered_at").alias("total_minutes"),
        F.when(F.col("picked_up_at").isNotNull(), "delivered").when(F.col("_cancelled"), "cancelled")
        .when(F.col("trips").isNotNull(), "open").otherwise("no_trip").alias("outcome"))


ORDER_OUTCOMES_SQL = f"""
WITH o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS ordered_at,
                  COUNT(pizza_id) AS pizzas FROM order_lines GROUP BY order_id),
t AS (SELECT order_id, COUNT(*) AS trips, MIN(pickup_time) AS picked_up_at,
             MAX(pickup_time + to_minutes(duration)) AS delivered_at, BOOL_OR(cancellation <> '') AS cancelled
      FROM ({q.CLEAN_TRIPS}) GROUP BY order_id)
SELECT coalesce(o.order_id, t.order_id) AS order_id, customer_id, ordered_at, coalesce(pizzas, 0) AS pizzas,
       coalesce(trips, 0) AS trips, picked_up_at, delivered_at,
       {q.MINUTES.format(start='ordered_at', end='delivered_at')} AS total_minutes,
       CASE WHEN picked_up_at IS NOT NULL THEN 'delivered' WHEN cancelled THEN 'cancelled'
            WHEN trips IS NOT NULL THEN 'open' ELSE 'no_trip' END AS outcome
FROM o FULL JOIN t ON o.order_id = t.order_id
"""


def courier_pay_and_revenue(order_lines: DataFrame, courier_trips: DataFrame, pizza_prices: DataFrame,
                            topping_prices: DataFrame, pay_per_km: float = 0.30) -> DataFrame:
    """Per pickup day: delivered pizzas, what they bring, what couriers are paid, and the rest.

    A pizza counts once, on the day of its order's first pickup, at its own
    price plus that of each extra topping; a missing price brings 0.  Every trip
    of the day is paid by its distance.  Pizzas are counted per kind before
    prices are looked up, and distances are added up as exact decimals.
    """
    trips = trips_with_exact_distance(courier_trips).where(F.col("pickup_time").isNotNull())
    paid = trips.groupBy(F.to_date("pickup_time").alias("pickup_day")).agg(F.sum("distance_km").alias("_km"))
    picked = trips.groupBy("order_id").agg(F.to_date(F.min("pickup_time")).alias("pickup_day"))
    kinds = (clean_lines(order_lines).where(F.col("pizza_id").isNotNull()).join(picked, "order_id")
             .groupBy("pickup_day", "pizza_id", "extras").agg(F.count(F.lit(1)).alias("_n")))
    extras = (kinds.select("extras").distinct().select("extras", F.explode(id_array("extras")).alias("topping_id"))
              .join(topping_prices, "topping_id").groupBy("extras").agg(F.sum("price").alias("_extra")))
    priced = kinds.join(pizza_prices, "pizza_id", "left").join(extras, "extras", "left")
    brought = F.coalesce("price", F.lit(0)) + F.coalesce("_extra", F.lit(0))
    sales = priced.groupBy("pickup_day").agg(
        F.sum("_n").alias("pizzas"), F.sum(F.when(F.col("price").isNull(), F.col("_n"))).alias("unpriced_pizzas"),
        F.sum(F.col("_n") * brought).alias("revenue"))
    daily = paid.join(sales, "pickup_day", "left").select(
        "pickup_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pizzas", "unpriced_pizzas", "revenue")],
        (F.coalesce("_km", F.lit(0)).cast("double") * pay_per_km).alias("courier_pay"))
    return daily.withColumn("margin", F.col("revenue") - F.col("courier_pay"))


COURIER_PAY_AND_REVENUE_SQL = f"""
WITH t AS (SELECT * FROM ({q.CLEAN_TRIPS_EXACT}) WHERE pickup_time IS NOT NULL),
pay AS (SELECT CAST(pickup_time AS DATE) AS pickup_day, coalesce(SUM(distance_km), 0) * 0.30 AS courier_pay
        FROM t GROUP BY pickup_day),
first AS (SELECT order_id, CAST(MIN(pickup_time) AS DATE) AS pickup_day FROM t GROUP BY order_id),
sold AS (SELECT f.pickup_day, p.price,
                (SELECT coalesce(SUM(x.price), 0) FROM topping_prices x
                 WHERE list_contains({q.id_list('l.extras')}, x.topping_id)) AS extra
         FROM order_lines l JOIN first f ON l.order_id = f.order_id
         LEFT JOIN pizza_prices p ON l.pizza_id = p.pizza_id WHERE l.pizza_id IS NOT NULL),
daily AS (SELECT pickup_day, COUNT(*) AS pizzas, COUNT(*) - COUNT(price) AS unpriced,
                 SUM(coalesce(price, 0) + extra) AS revenue FROM sold GROUP BY pickup_day)
SELECT pay.pickup_day, coalesce(pizzas, 0) AS pizzas, coalesce(unpriced, 0) AS unpriced_pizzas,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, CAST(courier_pay AS DOUBLE) AS courier_pay,
       CAST(coalesce(revenue, 0) - courier_pay AS DOUBLE) AS margin
FROM pay LEFT JOIN daily ON pay.pickup_day = daily.pickup_day
"""


def courier_hourly_load(courier_trips: DataFrame) -> DataFrame:
    """Trips in progress per courier and clock hour, from pickup until the trip's minutes are over.

    A trip adds one at its first hour and takes one away after its last,
    however long it ran.  These marks are added up per courier and hour, and
    their running sum is the load.  Only then are stretches of equal load
    written out hour by hour.  A trip that ends on the hour does not reach into
    the next; one without positive minutes counts in its pickup hour.
    """
    last_moment = F.when(F.col("duration") > 0, _finished_at() - F.expr("INTERVAL '0.000001' SECOND"))
    hour = F.expr("INTERVAL '1' HOUR")
    marks = (clean_trips(courier_trips).where(F.col("pickup_time").isNotNull())
             .select("courier_id", F.explode(F.array(
                 F.struct(hour_start("pickup_time").alias("hour"), F.lit(1).alias("change")),
                 F.struct((hour_start(F.coalesce(last_moment, "pickup_time")) + hour).alias("hour"),
                          F.lit(-1).alias("change")))).alias("mark")))
    changes = marks.groupBy("courier_id", "mark.hour").agg(F.sum("mark.change").alias("change")).where("change <> 0")
    in_time = Window.partitionBy("courier_id").orderBy("hour")
    load = changes.select("courier_id", "hour", F.lead("hour").over(in_time).alias("until"),
                          F.sum("change").over(in_time).alias("trips"))
    return load.where("trips > 0").select(
        "courier_id", F.explode(F.sequence("hour", F.col("until") - hour, hour)).alias("hour_start"), "trips")


COURIER_HOURLY_LOAD_SQL = f"""
SELECT courier_id, hour_start, COUNT(*) AS trips
FROM (SELECT courier_id, unnest(generate_series(
        date_trunc('hour', pickup_time),
        CASE WHEN duration > 0 THEN date_trunc('hour', pickup_time + to_minutes(duration) - INTERVAL 1 MICROSECOND)
             ELSE date_trunc('hour', pickup_time) END, INTERVAL 1 HOUR)) AS hour_start
      FROM ({q.CLEAN_TRIPS}) WHERE pickup_time IS NOT NULL)
GROUP BY courier_id, hour_start
"""


def delivery_promise_accuracy(courier_trips: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """How often each courier's deliveries took longer than promised for their distance.

    The promise is the least-squares line of minutes on distance over all trips
    of earlier dates.  That line needs only sums, so each date is reduced to one
    row, and running totals over these rows give every date its line.
    """
    trips = (trips_with_exact_distance(courier_trips)
             .where(F.col("pickup_time").isNotNull() & F.col("duration").isNotNull() & F.col("distance_km").isNotNull())
             .select("courier_id", F.to_date("pickup_time").alias("day"), F.col("distance_km").cast("double").alias("x"),
                     F.col("duration").cast("double").alias("y")))
    daily = trips.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.min("x").alias("low"), F.max("x").alias("high"))
    # One row per calendar date.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = daily.select("day", *[F.sum(c).over(earlier).alias(c) for c in ("n", "x", "y", "xx", "xy")],
                        F.min("low").over(earlier).alias("low"), F.max("high").over(earlier).alias("high"))
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    lines = (sums.where("low < high")
             .withColumn("slope", (n * F.col("xy") - x * y) / (n * F.col("xx") - x * x))
             .select("day", "slope", ((y - F.col("slope") * x) / n).alias("base")))
    late = F.col("y") > F.col("base") + F.col("slope") * F.col("x") + tolerance
    return (trips.join(lines, "day", "left").groupBy("courier_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.count("slope").alias("promised_trips"),
                 F.count_if(late).alias("late_trips"))
            .withColumn("late_share", F.try_divide("late_trips", "promised_trips")))


DELIVERY_PROMISE_ACCURACY_SQL = f"""
WITH t AS (SELECT courier_id, CAST(pickup_time AS DATE) AS day, CAST(distance_km AS DOUBLE) AS x, duration AS y
           FROM ({q.CLEAN_TRIPS_EXACT})
           WHERE pickup_time IS NOT NULL AND duration IS NOT NULL AND distance_km IS NOT NULL),
lines AS (SELECT d.day, regr_slope(t.y, t.x) AS slope, regr_intercept(t.y, t.x) AS base
          FROM (SELECT DISTINCT day FROM t) d JOIN t ON t.day < d.day
          GROUP BY d.day HAVING COUNT(DISTINCT t.x) > 1)
SELECT courier_id, COUNT(*) AS trips, COUNT(slope) AS promised_trips,
       COUNT(*) FILTER (WHERE y > base + slope * x + 0.000001) AS late_trips,
       COUNT(*) FILTER (WHERE y > base + slope * x + 0.000001) / nullif(COUNT(slope), 0) AS late_share
FROM t LEFT JOIN lines ON t.day = lines.day GROUP BY courier_id
"""
