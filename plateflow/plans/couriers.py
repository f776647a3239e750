"""Courier and delivery metrics: sign-ups, pickup delay, distance, speed, success.

Trip measures come from the cleaned courier feed (distinct rows, typed
values).  A courier fleet account can make a large share of all trips, so
per-courier results are partial aggregates, never per-courier sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.calendar import (month_start, sunday_week_of_year, weeks_from,
                                          whole_minutes)
from plateflow.functions.numbers import mean_of, ratio, rounded_percent
from plateflow.operators.delivery import clean_trips, trips_with_exact_distance
from plateflow.plans import feeds_sql as q


def weekly_signups(couriers: DataFrame, anchor: str = "2021-01-01") -> DataFrame:
    """Registrations per seven-day period from ``anchor`` (anchor..anchor+6 is week 1)."""
    return (couriers.groupBy(weeks_from("registration_date", anchor).alias("week_number"))
            .agg(F.count(F.lit(1)).alias("courier_count")))


WEEKLY_SIGNUPS_SQL = """
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week_number,
       COUNT(*) AS courier_count
FROM couriers GROUP BY week_number
"""


def signups_by_calendar_week(couriers: DataFrame, shift_days: int = 2) -> DataFrame:
    """Registrations per Sunday-based week of the year of the date ``shift_days`` later.

    Week numbers restart every year, so the same week of different years
    shares a row.
    """
    shifted = F.date_add("registration_date", shift_days)
    return (couriers.groupBy(sunday_week_of_year(shifted).alias("week_of_year"))
            .agg(F.count(F.lit(1)).alias("courier_count")))


SIGNUPS_BY_CALENDAR_WEEK_SQL = """
SELECT CAST(strftime(registration_date + INTERVAL 2 DAY, '%U') AS INTEGER) AS week_of_year,
       COUNT(*) AS courier_count
FROM couriers GROUP BY week_of_year
"""


def avg_pickup_minutes(delivered_lines: DataFrame) -> DataFrame:
    """Mean truncated minutes from order to pickup per courier, weighted by pizza."""
    return delivered_lines.groupBy("courier_id").agg(
        F.avg(whole_minutes("order_time", "pickup_time")).alias("avg_minutes"))


AVG_PICKUP_MINUTES_SQL = f"""
SELECT courier_id, AVG({q.MINUTES.format(start='order_time', end='pickup_time')}) AS avg_minutes
FROM ({q.DELIVERED}) GROUP BY courier_id
"""


def _delivered_orders(delivered_lines: DataFrame) -> DataFrame:
    return delivered_lines.groupBy("order_id").agg(
        F.count("pizza_id").alias("order_size"),
        F.min(whole_minutes("order_time", "pickup_time")).alias("minutes"))


def prep_time_by_order_size(delivered_lines: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per order size, each delivered order once."""
    return (_delivered_orders(delivered_lines).groupBy("order_size")
            .agg(F.avg("minutes").alias("avg_minutes")))


DELIVERED_ORDERS_SQL = f"""SELECT order_id, COUNT(pizza_id) AS order_size,
  MIN({q.MINUTES.format(start='order_time', end='pickup_time')}) AS minutes
  FROM ({q.DELIVERED}) GROUP BY order_id"""

PREP_TIME_BY_ORDER_SIZE_SQL = f"""
SELECT order_size, AVG(minutes) AS avg_minutes FROM ({DELIVERED_ORDERS_SQL}) GROUP BY order_size
"""


def prep_time_size_correlation(delivered_lines: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares line of pickup minutes on order size.

    One point per delivered order.  The statistics come from one global
    aggregate of exact integer sums, so no point is ever collected.
    """
    pts = _delivered_orders(delivered_lines).select(
        F.col("order_size").cast("decimal(38,0)").alias("x"),
        F.col("minutes").cast("decimal(38,0)").alias("y"))
    sums = pts.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                   F.sum(F.col("x") * F.col("x")).alias("sxx"),
                   F.sum(F.col("y") * F.col("y")).alias("syy"),
                   F.sum(F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("n").cast("decimal(38,0)")
    sxx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    syy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    sxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    slope = F.when(sxx > 0, sxy / sxx)
    return sums.select(
        F.col("n").alias("orders"),
        F.when((F.col("n") >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        .alias("correlation"),
        slope.alias("slope"),
        F.when(sxx > 0, (F.col("sy").cast("double") - slope * F.col("sx").cast("double"))
               / F.col("n")).alias("intercept"))


PREP_TIME_SIZE_CORRELATION_SQL = f"""
WITH p AS (SELECT CAST(order_size AS HUGEINT) AS x, CAST(minutes AS HUGEINT) AS y
           FROM ({DELIVERED_ORDERS_SQL})),
s AS (SELECT COUNT(*) AS n, SUM(x) AS sx, SUM(y) AS sy, SUM(x*x) AS sxx, SUM(y*y) AS syy,
             SUM(x*y) AS sxy FROM p),
m AS (SELECT n, sx, sy, CAST(n*sxx - sx*sx AS DOUBLE) AS vx, CAST(n*syy - sy*sy AS DOUBLE) AS vy,
             CAST(n*sxy - sx*sy AS DOUBLE) AS cxy FROM s)
SELECT n AS orders,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation,
       CASE WHEN vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN vx > 0 THEN (CAST(sy AS DOUBLE) - (cxy / vx) * CAST(sx AS DOUBLE)) / n END
         AS intercept
FROM m
"""


def avg_distance_per_customer(delivered_lines: DataFrame) -> DataFrame:
    """Mean whole-kilometre distance per customer over delivered pizzas."""
    return delivered_lines.groupBy("customer_id").agg(
        mean_of(F.sum("distance"), F.count("distance")).alias("avg_distance"))


AVG_DISTANCE_PER_CUSTOMER_SQL = f"""
SELECT customer_id, CAST(SUM(distance) AS DOUBLE) / NULLIF(COUNT(distance), 0) AS avg_distance
FROM ({q.DELIVERED}) GROUP BY customer_id
"""


def delivery_duration_range(trips: DataFrame) -> DataFrame:
    """Longest minus shortest cleaned trip duration, in minutes."""
    return trips.agg((F.max("duration") - F.min("duration")).cast("int").alias("duration_range"))


DELIVERY_DURATION_RANGE_SQL = f"""
SELECT CAST(MAX(duration) - MIN(duration) AS INTEGER) AS duration_range FROM ({q.CLEAN_TRIPS})
"""


def delivery_speed(trips: DataFrame) -> DataFrame:
    """Mean km/h per (courier, order) over trips with a distance, to 4 places, sorted.

    Speeds are computed in decimal arithmetic and rounded half away from zero,
    so a value such as 44.44445 rounds the way it reads.
    """
    with_distance = trips.where(F.col("distance").isNotNull())
    speed = F.when(F.col("duration") != 0,
                   (F.col("distance").cast("decimal(12,0)") * 60)
                   / F.col("duration").cast("decimal(10,0)"))
    out = with_distance.groupBy("courier_id", "order_id").agg(
        F.sum(speed).alias("_total"), F.count(speed).alias("_count"))
    mean = F.when(F.col("_count") > 0,
                  F.col("_total") / F.col("_count").cast("decimal(20,0)"))
    return (out.select("courier_id", "order_id", F.round(mean, 4).cast("double").alias("speed"))
            .orderBy("courier_id", "speed"))


DELIVERY_SPEED_SQL = f"""
SELECT courier_id, order_id,
       ROUND(AVG(CASE WHEN duration <> 0 THEN CAST(distance AS DOUBLE) * 60 / duration END), 4)
         AS speed
FROM ({q.CLEAN_TRIPS}) WHERE distance IS NOT NULL
GROUP BY courier_id, order_id ORDER BY courier_id, speed
"""


def delivery_success_rate(trips: DataFrame) -> DataFrame:
    """Whole percentage of each courier's cleaned trips that have a distance."""
    out = trips.groupBy("courier_id").agg(F.count("distance").alias("_n"),
                                          F.count(F.lit(1)).alias("_all"))
    return out.select("courier_id", rounded_percent("_n", "_all").alias("success_rate"))


DELIVERY_SUCCESS_RATE_SQL = f"""
SELECT courier_id, CAST((200 * COUNT(distance) + COUNT(*)) // (2 * COUNT(*)) AS BIGINT)
         AS success_rate
FROM ({q.CLEAN_TRIPS}) GROUP BY courier_id
"""


def courier_scorecard(couriers: DataFrame, courier_trips: DataFrame,
                      order_lines: DataFrame) -> DataFrame:
    """One row per registered courier: trips, deliveries, cancellations, success rate,
    mean pickup delay from the order's first line, and mean speed with exact distances."""
    trips = trips_with_exact_distance(courier_trips)
    firsts = order_lines.groupBy("order_id").agg(F.min("order_time").alias("_first"))
    picked = F.col("pickup_time").isNotNull()
    rows = trips.join(firsts, "order_id", "left").select(
        "courier_id", "pickup_time", "distance", "cancellation",
        F.when(picked, whole_minutes("_first", "pickup_time")).alias("_minutes"),
        F.when(picked & (F.col("duration") > 0),
               F.col("distance_km").cast("double") / (F.col("duration") / 60.0)).alias("_speed"))
    per_courier = rows.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("_trips"), F.count("pickup_time").alias("_delivered"),
        F.count_if(F.col("cancellation") != "").alias("_cancelled"),
        F.count("distance").alias("_with_distance"),
        F.avg("_minutes").alias("avg_pickup_minutes"), F.avg("_speed").alias("avg_speed_kmh"))
    out = couriers.join(per_courier, "courier_id", "left")
    return out.select(
        "courier_id", "registration_date",
        F.coalesce("_trips", F.lit(0)).alias("trips"),
        F.coalesce("_delivered", F.lit(0)).alias("delivered"),
        F.coalesce("_cancelled", F.lit(0)).alias("cancelled"),
        rounded_percent("_with_distance", "_trips").alias("success_rate"),
        "avg_pickup_minutes", "avg_speed_kmh")


COURIER_SCORECARD_SQL = f"""
WITH t AS ({q.CLEAN_TRIPS_EXACT}),
f AS (SELECT order_id, MIN(order_time) AS first_time FROM order_lines GROUP BY order_id),
r AS (SELECT t.courier_id, t.pickup_time, t.distance, t.cancellation,
             CASE WHEN t.pickup_time IS NOT NULL
                  THEN {q.MINUTES.format(start='f.first_time', end='t.pickup_time')} END AS minutes,
             CASE WHEN t.pickup_time IS NOT NULL AND t.duration > 0
                  THEN CAST(t.distance_km AS DOUBLE) / (t.duration / 60.0) END AS speed
      FROM t LEFT JOIN f ON t.order_id = f.order_id),
pc AS (SELECT courier_id, COUNT(*) AS trips, COUNT(pickup_time) AS delivered,
              COUNT(*) FILTER (WHERE cancellation <> '') AS cancelled,
              COUNT(distance) AS with_distance, AVG(minutes) AS avg_pickup_minutes,
              AVG(speed) AS avg_speed_kmh
       FROM r GROUP BY courier_id)
SELECT c.courier_id, c.registration_date, COALESCE(pc.trips, 0) AS trips,
       COALESCE(pc.delivered, 0) AS delivered, COALESCE(pc.cancelled, 0) AS cancelled,
       CASE WHEN pc.trips > 0 THEN CAST((200 * pc.with_distance + pc.trips) // (2 * pc.trips) AS BIGINT)
       END AS success_rate,
       pc.avg_pickup_minutes, pc.avg_speed_kmh
FROM couriers c LEFT JOIN pc ON c.courier_id = pc.courier_id
"""


def cancellation_breakdown(courier_trips: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cancelled orders per order month and cause, and their share of the month's
    dispatched orders (orders with lines and any trip)."""
    firsts = order_lines.groupBy("order_id").agg(F.min("order_time").alias("_first"))
    trips = clean_trips(courier_trips).join(firsts, "order_id").withColumn(
        "order_month", month_start("_first"))
    reason = F.lower(F.ltrim("cancellation"))
    cause = (F.when(reason.startswith("restaurant cancellation"), "restaurant")
             .when(reason.startswith("customer cancellation"), "customer").otherwise("other"))
    dispatched = (trips.select("order_month", "order_id").distinct()
                  .groupBy("order_month").agg(F.count(F.lit(1)).alias("_dispatched")))
    cancelled = (trips.where(F.col("cancellation") != "")
                 .select("order_month", "order_id", cause.alias("cause")).distinct()
                 .groupBy("order_month", "cause").agg(F.count(F.lit(1)).alias("cancelled_orders")))
    return (cancelled.join(dispatched, "order_month")
            .select("order_month", "cause", "cancelled_orders",
                    ratio("cancelled_orders", "_dispatched").alias("share")))


CANCELLATION_BREAKDOWN_SQL = f"""
WITH f AS (SELECT order_id, MIN(order_time) AS first_time FROM order_lines GROUP BY order_id),
t AS (SELECT c.*, CAST(date_trunc('month', f.first_time) AS DATE) AS order_month,
             CASE WHEN starts_with(lower(ltrim(c.cancellation)), 'restaurant cancellation')
                    THEN 'restaurant'
                  WHEN starts_with(lower(ltrim(c.cancellation)), 'customer cancellation')
                    THEN 'customer'
                  ELSE 'other' END AS cause
      FROM ({q.CLEAN_TRIPS}) c JOIN f ON c.order_id = f.order_id),
d AS (SELECT order_month, COUNT(DISTINCT order_id) AS dispatched FROM t GROUP BY order_month),
x AS (SELECT order_month, cause, COUNT(DISTINCT order_id) AS cancelled_orders FROM t
      WHERE cancellation <> '' GROUP BY order_month, cause)
SELECT x.order_month, x.cause, x.cancelled_orders,
       CAST(x.cancelled_orders AS DOUBLE) / d.dispatched AS share
FROM x JOIN d ON x.order_month = d.order_month
"""


def courier_activation(couriers: DataFrame, courier_trips: DataFrame) -> DataFrame:
    """Per registered courier: first pickup, days from registering to it, and pickups
    dated before registration."""
    picked = clean_trips(courier_trips).where(F.col("pickup_time").isNotNull())
    daily = picked.groupBy("courier_id", F.to_date("pickup_time").alias("_day")).agg(
        F.min("pickup_time").alias("_first"), F.count(F.lit(1)).alias("_n"))
    rows = couriers.join(daily, "courier_id", "left")
    out = rows.groupBy("courier_id", "registration_date").agg(
        F.min("_first").alias("first_pickup"),
        F.sum(F.when(F.col("_day") < F.col("registration_date"), F.col("_n"))).alias("_early"))
    return out.select(
        "courier_id", "registration_date", "first_pickup",
        F.datediff(F.to_date("first_pickup"), "registration_date").alias("days_to_first"),
        F.coalesce("_early", F.lit(0)).cast("bigint").alias("pickups_before_registration"))


COURIER_ACTIVATION_SQL = f"""
WITH t AS (SELECT * FROM ({q.CLEAN_TRIPS}) WHERE pickup_time IS NOT NULL)
SELECT c.courier_id, c.registration_date, MIN(t.pickup_time) AS first_pickup,
       CAST(CAST(MIN(t.pickup_time) AS DATE) - c.registration_date AS INTEGER) AS days_to_first,
       COUNT(t.pickup_time) FILTER (WHERE CAST(t.pickup_time AS DATE) < c.registration_date)
         AS pickups_before_registration
FROM couriers c LEFT JOIN t ON c.courier_id = t.courier_id
GROUP BY c.courier_id, c.registration_date
"""


def speed_trend_by_courier(trips: DataFrame) -> DataFrame:
    """Least-squares trend of trip speed (km/h) against each courier's delivery number.

    Deliveries are numbered 1, 2, ... per courier by pickup time, then order
    id, then distance and duration (which keeps the numbering repeatable).
    The slope needs only sums over the numbers, and those split by day: with
    ``o`` deliveries on the courier's earlier days and local numbers ``r`` on
    a day, a delivery's number is ``o + r``.  So each (courier, day) is
    numbered and summed on its own, one small window over the courier's days
    supplies ``o``, and no delivery is sorted with all of its courier's
    others or joined back.  A fleet account with a large share of all trips
    is spread over its days.
    """
    rows = trips.where(F.col("pickup_time").isNotNull() & F.col("distance").isNotNull()
                       & (F.col("duration") > 0))
    rows = rows.select("courier_id", F.to_date("pickup_time").alias("_day"),
                       (F.col("distance").cast("double") / (F.col("duration") / 60.0))
                       .alias("_speed"),
                       "pickup_time", "order_id", "distance", "duration")
    in_day = Window.partitionBy("courier_id", "_day").orderBy(
        "pickup_time", "order_id", "distance", "duration")
    ranked = rows.withColumn("_r", F.row_number().over(in_day).cast("double"))
    days = ranked.groupBy("courier_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_speed").alias("_s"),
        F.sum(F.col("_r") * F.col("_speed")).alias("_rs"))
    before = Window.partitionBy("courier_id").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = days.withColumn("_o", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double"))
    out = days.groupBy("courier_id").agg(
        F.sum("_n").alias("deliveries"), F.sum("_s").alias("_sy"),
        F.sum(F.col("_o") * F.col("_s") + F.col("_rs")).alias("_sxy"))
    n = F.col("deliveries").cast("double")
    mean_x = (n + 1) / 2
    # Sequence numbers are 1..n, so their spread is known exactly: n(n^2 - 1) / 12.
    sxx = n * (n * n - 1) / 12
    slope = (F.col("_sxy") - mean_x * F.col("_sy")) / sxx
    return out.select("courier_id", "deliveries", (F.col("_sy") / n).alias("mean_speed"),
                      F.when(F.col("deliveries") >= 2, slope).alias("slope"))


SPEED_TREND_BY_COURIER_SQL = f"""
WITH r AS (SELECT courier_id, CAST(distance AS DOUBLE) / (duration / 60.0) AS speed,
                  ROW_NUMBER() OVER (PARTITION BY courier_id
                                     ORDER BY pickup_time, order_id, distance, duration) AS seq
           FROM ({q.CLEAN_TRIPS})
           WHERE pickup_time IS NOT NULL AND distance IS NOT NULL AND duration > 0)
SELECT courier_id, COUNT(*) AS deliveries, AVG(speed) AS mean_speed,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(speed, seq) END AS slope
FROM r GROUP BY courier_id
"""


def delivery_duration_fit(courier_trips: DataFrame) -> DataFrame:
    """Per courier least-squares fit duration = base_minutes + minutes_per_km * distance.

    Distances keep their fraction.  All statistics are mergeable aggregates
    (count, means, co-moments), so each courier's fit is a partial aggregate
    whatever its number of trips.
    """
    rows = trips_with_exact_distance(courier_trips).where(
        F.col("duration").isNotNull() & F.col("distance_km").isNotNull())
    y, x = F.col("duration").cast("double"), F.col("distance_km").cast("double")
    out = rows.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("trips"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_intercept"),
        F.corr(y, x).alias("_corr"))
    has_x = F.col("_vx") > 0
    return out.select(
        "courier_id", "trips",
        F.when(has_x, F.col("_slope")).alias("minutes_per_km"),
        F.when(has_x, F.col("_intercept")).alias("base_minutes"),
        F.when(has_x & (F.col("_vy") > 0), F.col("_corr") * F.col("_corr")).alias("r_squared"))


DELIVERY_DURATION_FIT_SQL = f"""
WITH r AS (SELECT courier_id, CAST(duration AS DOUBLE) AS y, CAST(distance_km AS DOUBLE) AS x
           FROM ({q.CLEAN_TRIPS_EXACT}) WHERE duration IS NOT NULL AND distance_km IS NOT NULL)
SELECT courier_id, COUNT(*) AS trips,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS minutes_per_km,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS base_minutes,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) * corr(y, x) END AS r_squared
FROM r GROUP BY courier_id
"""


def approx_pickup_minutes_quantiles(courier_trips: DataFrame, order_lines: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Per courier: exact trip count and approximate median and 90th percentile of
    whole minutes from the order's first line to pickup.

    ``percentile_approx`` keeps a mergeable quantile summary per courier with
    rank error at most 1/``accuracy`` of the courier's trips, and returns
    values that occur in the data.
    """
    firsts = order_lines.groupBy("order_id").agg(F.min("order_time").alias("_first"))
    rows = (clean_trips(courier_trips).where(F.col("pickup_time").isNotNull())
            .join(firsts, "order_id")
            .withColumn("_minutes", whole_minutes("_first", "pickup_time")))
    out = rows.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("_minutes", [0.5, 0.9], accuracy).alias("_q"))
    return out.select("courier_id", "trips", F.col("_q")[0].cast("bigint").alias("p50_minutes"),
                      F.col("_q")[1].cast("bigint").alias("p90_minutes"))
