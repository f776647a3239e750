"""Order metrics of the delivery service: volumes, mixes, sizes and modifications.

Inputs are the raw ``order_lines`` feed (one row per pizza; identical rows
are two pizzas), the raw ``courier_trips`` feed, and the pizza catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.calendar import month_start, months_between_starts, weekday_name
from plateflow.functions.numbers import mean_of, ratio
from plateflow.functions.text import id_array
from plateflow.operators.delivery import (clean_lines, is_modified,
                                          orders_with_trips, picked_up_raw,
                                          trips_with_exact_distance)
from plateflow.plans import feeds_sql as q


def items_ordered(order_lines: DataFrame) -> DataFrame:
    """Pizzas ordered (non-NULL pizza ids), cancelled orders included."""
    return order_lines.agg(F.count("pizza_id").alias("item_count"))


ITEMS_ORDERED_SQL = "SELECT COUNT(pizza_id) AS item_count FROM order_lines"


def unique_orders(order_lines: DataFrame) -> DataFrame:
    """Distinct order ids."""
    return order_lines.agg(F.count_distinct("order_id").alias("unique_orders"))


UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM order_lines"


def deliveries_per_courier(courier_trips: DataFrame) -> DataFrame:
    """Distinct trips picked up per courier, judged from the raw pickup text."""
    return (picked_up_raw(courier_trips).groupBy("courier_id")
            .agg(F.count(F.lit(1)).alias("orders_delivered")))


DELIVERIES_PER_COURIER_SQL = f"""
SELECT courier_id, COUNT(*) AS orders_delivered FROM ({q.PICKED_RAW}) GROUP BY courier_id
"""


def delivered_by_pizza(courier_trips: DataFrame, order_lines: DataFrame,
                       pizza_types: DataFrame) -> DataFrame:
    """Pizzas of picked-up orders per pizza name; ids sharing a name merge."""
    picked = picked_up_raw(courier_trips).select("order_id")
    return (picked.join(order_lines.select("order_id", "pizza_id"), "order_id")
            .join(pizza_types, "pizza_id").groupBy("pizza_name")
            .agg(F.count(F.lit(1)).alias("item_count")))


DELIVERED_BY_PIZZA_SQL = f"""
SELECT pt.pizza_name, COUNT(*) AS item_count
FROM ({q.PICKED_RAW}) t JOIN order_lines l ON t.order_id = l.order_id
JOIN pizza_types pt ON l.pizza_id = pt.pizza_id GROUP BY pt.pizza_name
"""


def ordered_by_pizza(order_lines: DataFrame) -> DataFrame:
    """Pizzas ordered per pizza id; NULL ids form one row with a count of 0."""
    return order_lines.groupBy("pizza_id").agg(F.count("pizza_id").alias("item_count"))


ORDERED_BY_PIZZA_SQL = ("SELECT pizza_id, COUNT(pizza_id) AS item_count FROM order_lines "
                        "GROUP BY pizza_id")


def customer_pizza_mix(order_lines: DataFrame, pizza_types: DataFrame) -> DataFrame:
    """Pizzas per customer and pizza name, long form with no zero rows."""
    return (order_lines.select("customer_id", "pizza_id").join(pizza_types, "pizza_id")
            .groupBy("customer_id", "pizza_name").agg(F.count(F.lit(1)).alias("item_count")))


CUSTOMER_PIZZA_MIX_SQL = """
SELECT l.customer_id, pt.pizza_name, COUNT(*) AS item_count
FROM order_lines l JOIN pizza_types pt ON l.pizza_id = pt.pizza_id
GROUP BY l.customer_id, pt.pizza_name
"""


def max_order_size(order_lines: DataFrame) -> DataFrame:
    """The most pizzas in any one order, delivered or not."""
    sizes = order_lines.groupBy("order_id").agg(F.count("pizza_id").alias("_n"))
    return sizes.agg(F.max("_n").alias("max_items"))


MAX_ORDER_SIZE_SQL = """
SELECT MAX(n) AS max_items FROM (SELECT order_id, COUNT(pizza_id) AS n FROM order_lines
                                 GROUP BY order_id)
"""


def largest_delivered_order(order_lines: DataFrame, courier_trips: DataFrame,
                            k: int = 1) -> DataFrame:
    """The ``k`` picked-up orders with most pizzas; ties go to the smaller order id."""
    # Each trip of an order counts its pizzas, so one sum by order takes the place of a join.
    picked = picked_up_raw(courier_trips).select("order_id", F.lit(1).alias("trip"))
    lines = order_lines.select("order_id", F.col("pizza_id").isNotNull().cast("int").alias("pizza"))
    sizes = (lines.unionByName(picked, allowMissingColumns=True).where(F.col("order_id").isNotNull())
             .groupBy("order_id").agg((F.sum("trip") * F.sum("pizza")).alias("item_count"))
             .where(F.col("item_count").isNotNull()))
    return sizes.orderBy(F.desc("item_count"), F.asc("order_id")).limit(k)


LARGEST_DELIVERED_ORDER_SQL = f"""
SELECT t.order_id, COUNT(l.pizza_id) AS item_count
FROM ({q.PICKED_RAW}) t JOIN order_lines l ON t.order_id = l.order_id
GROUP BY t.order_id ORDER BY item_count DESC, t.order_id LIMIT 1
"""


def modification_counts(delivered_lines: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas without and with a change, and the smallest change pair.

    Delivered rows are first counted per (customer, exclusions, extras), so
    the representative pair is chosen over a handful of rows per customer.
    """
    combos = (delivered_lines.groupBy("customer_id", "exclusions", "extras")
              .agg(F.count(F.lit(1)).alias("_n")))
    unchanged = ~is_modified("exclusions") & ~is_modified("extras")
    out = combos.groupBy("customer_id").agg(
        F.min(F.struct("exclusions", "extras")).alias("_pair"),
        F.coalesce(F.sum(F.when(unchanged, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("not_changed"),
        F.coalesce(F.sum(F.when(~unchanged, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("changed"))
    return out.select("customer_id", F.col("_pair.exclusions").alias("exclusions"),
                      F.col("_pair.extras").alias("extras"), "not_changed", "changed")


MODIFICATION_COUNTS_SQL = f"""
WITH d AS ({q.DELIVERED}),
firsts AS (SELECT customer_id, exclusions, extras,
                  ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY exclusions, extras) AS rn
           FROM d)
SELECT f.customer_id, f.exclusions, f.extras,
  (SELECT COUNT(*) FROM d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id
     AND d.exclusions = '' AND d.extras = '') AS not_changed,
  (SELECT COUNT(*) FROM d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id
     AND (d.exclusions <> '' OR d.extras <> '')) AS changed
FROM firsts f WHERE rn = 1
"""


def fully_modified_items(delivered_lines: DataFrame) -> DataFrame:
    """One row: delivered pizzas with both an exclusion and an extra, and the smallest customer."""
    both = delivered_lines.where(is_modified("exclusions") & is_modified("extras"))
    return both.agg(F.min("customer_id").alias("customer_id"),
                    F.count(F.lit(1)).alias("item_count"))


FULLY_MODIFIED_ITEMS_SQL = f"""
SELECT MIN(customer_id) AS customer_id, COUNT(*) AS item_count FROM ({q.DELIVERED})
WHERE exclusions <> '' AND extras <> ''
"""


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of the day, sorted by hour; empty hours absent."""
    return (lines.groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(F.count("pizza_id").alias("item_count")).orderBy("hour_of_day"))


VOLUME_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(pizza_id) AS item_count
FROM order_lines GROUP BY hour_of_day ORDER BY hour_of_day
"""


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas ordered per weekday (Sunday = 1), with the day's name, sorted by day.

    The name is attached to the (at most seven) result rows, not to every line.
    """
    counts = (lines.groupBy(F.dayofweek("order_time").alias("day_of_week"))
              .agg(F.count("pizza_id").alias("item_count")))
    return (counts.select("day_of_week", weekday_name("day_of_week").alias("day_name"),
                          "item_count").orderBy("day_of_week"))


VOLUME_BY_WEEKDAY_SQL = """
SELECT CAST(dayofweek(order_time) + 1 AS INTEGER) AS day_of_week, dayname(order_time) AS day_name,
       COUNT(pizza_id) AS item_count
FROM order_lines GROUP BY day_of_week, day_name ORDER BY day_of_week
"""


def weekday_hour_heatmap(order_lines: DataFrame) -> DataFrame:
    """Distinct orders and pizzas for every weekday and hour that has lines.

    Lines are first counted per (weekday, hour, order), which both pre-aggregates
    and makes the distinct order count a plain count.
    """
    per_order = order_lines.groupBy(
        F.dayofweek("order_time").alias("day_of_week"),
        F.hour("order_time").alias("hour_of_day"), "order_id").agg(
        F.count("pizza_id").alias("_items"))
    return per_order.groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_items").cast("bigint").alias("item_count"))


WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT CAST(dayofweek(order_time) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(order_time) AS INTEGER) AS hour_of_day,
       COUNT(DISTINCT order_id) AS orders, COUNT(pizza_id) AS item_count
FROM order_lines GROUP BY day_of_week, hour_of_day
"""


def daily_delivery_summary(order_lines: DataFrame, courier_trips: DataFrame) -> DataFrame:
    """Per order day: orders, pizzas, deliveries, cancellations, orders with no trip,
    and mean trip duration."""
    orders = orders_with_trips(order_lines, courier_trips)
    return orders.groupBy(F.to_date("first_time").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("bigint").alias("items"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.count_if(F.col("cancelled")).alias("cancelled_orders"),
        F.count_if(F.col("delivered").isNull()).alias("no_trip_orders"),
        mean_of(F.sum("duration_total"), F.sum("duration_count")).alias("avg_duration"))


DAILY_DELIVERY_SUMMARY_SQL = f"""
WITH o AS ({q.ORDER_FACTS}), t AS ({q.TRIP_FACTS})
SELECT CAST(o.first_time AS DATE) AS order_day, COUNT(*) AS orders,
       CAST(SUM(o.pizzas) AS BIGINT) AS items,
       COUNT(*) FILTER (WHERE t.delivered) AS delivered_orders,
       COUNT(*) FILTER (WHERE t.cancelled) AS cancelled_orders,
       COUNT(*) FILTER (WHERE t.order_id IS NULL) AS no_trip_orders,
       CAST(SUM(t.duration_total) AS DOUBLE) / NULLIF(SUM(t.duration_count), 0) AS avg_duration
FROM o LEFT JOIN t ON o.order_id = t.order_id GROUP BY order_day
"""


def order_size_distribution(order_lines: DataFrame, courier_trips: DataFrame) -> DataFrame:
    """For each order size (lines per order), orders delivered, cancelled and never dispatched."""
    orders = orders_with_trips(order_lines, courier_trips)
    out = orders.groupBy(F.col("line_count").alias("order_size")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delivered")).alias("delivered"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        F.count_if(F.col("delivered").isNull()).alias("no_trip"))
    return out.withColumn("cancel_rate", ratio("cancelled", "orders"))


ORDER_SIZE_DISTRIBUTION_SQL = f"""
WITH o AS ({q.ORDER_FACTS}), t AS ({q.TRIP_FACTS})
SELECT o.line_count AS order_size, COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE t.delivered) AS delivered,
       COUNT(*) FILTER (WHERE t.cancelled) AS cancelled,
       COUNT(*) FILTER (WHERE t.order_id IS NULL) AS no_trip,
       CAST(COUNT(*) FILTER (WHERE t.cancelled) AS DOUBLE) / COUNT(*) AS cancel_rate
FROM o LEFT JOIN t ON o.order_id = t.order_id GROUP BY o.line_count
"""


def customer_order_cohorts(order_lines: DataFrame) -> DataFrame:
    """Customers active per (first-order month, months since), for retention curves.

    Lines collapse to distinct (customer, month) first, so every later step
    handles at most one row per customer and month.
    """
    active = (order_lines.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_time").alias("_month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    return (active.join(cohorts, "customer_id")
            .groupBy("cohort_month",
                     months_between_starts("_month", "cohort_month").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("customers")))


CUSTOMER_ORDER_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS m
           FROM order_lines WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM a GROUP BY customer_id)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       COUNT(*) AS customers
FROM a JOIN c ON a.customer_id = c.customer_id GROUP BY c.cohort_month, months_since
"""


def pizza_modification_rates(order_lines: DataFrame, pizza_types: DataFrame) -> DataFrame:
    """Per pizza name: lines, lines with exclusions or extras, and their shares."""
    rows = clean_lines(order_lines).join(pizza_types, "pizza_id")
    out = rows.groupBy("pizza_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_modified("exclusions")).alias("with_exclusion"),
        F.count_if(is_modified("extras")).alias("with_extra"))
    return (out.withColumn("exclusion_share", ratio("with_exclusion", "lines"))
            .withColumn("extra_share", ratio("with_extra", "lines")))


PIZZA_MODIFICATION_RATES_SQL = f"""
SELECT pt.pizza_name, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE l.exclusions <> '') AS with_exclusion,
       COUNT(*) FILTER (WHERE l.extras <> '') AS with_extra,
       CAST(COUNT(*) FILTER (WHERE l.exclusions <> '') AS DOUBLE) / COUNT(*) AS exclusion_share,
       CAST(COUNT(*) FILTER (WHERE l.extras <> '') AS DOUBLE) / COUNT(*) AS extra_share
FROM ({q.CLEAN_LINES}) l JOIN pizza_types pt ON l.pizza_id = pt.pizza_id GROUP BY pt.pizza_name
"""


def topping_usage(delivered_lines: DataFrame, pizza_recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Times each topping went onto delivered pizzas, after exclusions and extras.

    Delivered pizzas are counted per (pizza, exclusions, extras) before any
    list is parsed, so the list work runs once per distinct combination, not
    once per pizza; counts then explode by topping and sum.
    """
    combos = (delivered_lines.groupBy("pizza_id", "exclusions", "extras")
              .agg(F.count(F.lit(1)).alias("_n")))
    recipes = pizza_recipes.select("pizza_id", id_array("toppings").alias("_standard"))
    used = (combos.join(recipes, "pizza_id", "left").select(
        "_n", F.explode(F.concat(
            F.array_except(F.coalesce("_standard", F.array().cast("array<bigint>")),
                           id_array("exclusions")),
            id_array("extras"))).alias("topping_id")))
    totals = used.groupBy("topping_id").agg(F.sum("_n").alias("_used"))
    return (toppings.join(totals, "topping_id", "left")
            .select("topping_id", "topping_name",
                    F.coalesce("_used", F.lit(0)).cast("bigint").alias("times_used")))


TOPPING_USAGE_SQL = f"""
WITH d AS ({q.DELIVERED}),
per AS (SELECT d.pizza_id, d.exclusions, d.extras, {q.id_list('r.toppings')} AS std
        FROM d LEFT JOIN pizza_recipes r ON d.pizza_id = r.pizza_id),
used AS (
  SELECT unnest(list_filter(std, lambda x: NOT list_contains({q.id_list('exclusions')}, x))) AS topping_id
  FROM per
  UNION ALL
  SELECT unnest({q.id_list('extras')}) AS topping_id FROM per)
SELECT t.topping_id, t.topping_name, COUNT(u.topping_id) AS times_used
FROM toppings t LEFT JOIN used u ON t.topping_id = u.topping_id
GROUP BY t.topping_id, t.topping_name
"""


def recipe_ingredients(pizza_recipes: DataFrame, pizza_types: DataFrame,
                       toppings: DataFrame) -> DataFrame:
    """Each recipe spelled out: known topping names sorted and joined with ', '."""
    ids = pizza_recipes.select("pizza_id", F.explode_outer(id_array("toppings")).alias("topping_id"))
    named = ids.join(toppings, "topping_id", "left")
    per_recipe = named.groupBy("pizza_id").agg(
        F.sort_array(F.collect_list("topping_name")).alias("_names"))
    return (per_recipe.join(pizza_types, "pizza_id", "left")
            .select("pizza_id", "pizza_name",
                    F.array_join("_names", ", ").alias("topping_names"),
                    F.size("_names").alias("topping_count")))


RECIPE_INGREDIENTS_SQL = f"""
WITH ids AS (SELECT pizza_id, unnest({q.id_list('toppings')}) AS topping_id FROM pizza_recipes),
named AS (SELECT ids.pizza_id, t.topping_name FROM ids JOIN toppings t
          ON ids.topping_id = t.topping_id),
agg AS (SELECT r.pizza_id, list_sort(list(n.topping_name) FILTER (WHERE n.topping_name IS NOT NULL))
               AS names
        FROM pizza_recipes r LEFT JOIN named n ON r.pizza_id = n.pizza_id GROUP BY r.pizza_id)
SELECT agg.pizza_id, pt.pizza_name, array_to_string(coalesce(names, []), ', ') AS topping_names,
       CAST(len(coalesce(names, [])) AS INTEGER) AS topping_count
FROM agg LEFT JOIN pizza_types pt ON agg.pizza_id = pt.pizza_id
"""


def customer_delivery_profile(order_lines: DataFrame, courier_trips: DataFrame) -> DataFrame:
    """One row per delivery customer: orders, pizzas, deliveries, cancellations,
    mean exact distance of picked-up trips, and first and last order time."""
    per_order = (order_lines.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id", "order_id").agg(
                     F.count("pizza_id").alias("_pizzas"),
                     F.min("order_time").alias("_first"), F.max("order_time").alias("_last")))
    trips = trips_with_exact_distance(courier_trips)
    picked = F.col("pickup_time").isNotNull()
    per_trip_order = trips.groupBy("order_id").agg(
        F.max(picked).alias("_delivered"),
        F.max(F.col("cancellation") != "").alias("_cancelled"),
        F.sum(F.when(picked, F.col("distance_km"))).alias("_dist_total"),
        F.count(F.when(picked, F.col("distance_km"))).alias("_dist_count"))
    rows = per_order.join(per_trip_order, "order_id", "left")
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_pizzas").cast("bigint").alias("pizzas"),
        F.count_if(F.col("_delivered")).alias("delivered_orders"),
        F.count_if(F.col("_cancelled")).alias("cancelled_orders"),
        mean_of(F.sum("_dist_total"), F.sum("_dist_count")).alias("avg_distance_km"),
        F.min("_first").alias("first_order"), F.max("_last").alias("last_order"))


CUSTOMER_DELIVERY_PROFILE_SQL = f"""
WITH po AS (SELECT customer_id, order_id, COUNT(pizza_id) AS pizzas, MIN(order_time) AS f,
                   MAX(order_time) AS l
            FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id),
t AS ({q.CLEAN_TRIPS_EXACT}),
pt AS (SELECT order_id, BOOL_OR(pickup_time IS NOT NULL) AS delivered,
              BOOL_OR(cancellation <> '') AS cancelled,
              SUM(distance_km) FILTER (WHERE pickup_time IS NOT NULL) AS dist_total,
              COUNT(distance_km) FILTER (WHERE pickup_time IS NOT NULL) AS dist_count
       FROM t GROUP BY order_id)
SELECT po.customer_id, COUNT(*) AS orders, CAST(SUM(po.pizzas) AS BIGINT) AS pizzas,
       COUNT(*) FILTER (WHERE pt.delivered) AS delivered_orders,
       COUNT(*) FILTER (WHERE pt.cancelled) AS cancelled_orders,
       CAST(SUM(pt.dist_total) AS DOUBLE) / NULLIF(SUM(pt.dist_count), 0) AS avg_distance_km,
       MIN(po.f) AS first_order, MAX(po.l) AS last_order
FROM po LEFT JOIN pt ON po.order_id = pt.order_id GROUP BY po.customer_id
"""


def approx_daily_distinct_customers(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++, relative error ``rsd``).

    The sketch merges map-side, so a day's estimate never needs that day's
    customer ids in one place.
    """
    return (order_lines.groupBy(F.to_date("order_time").alias("order_day"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("customers_estimate")))


def topping_modification_counts(order_lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per topping: ordered pizzas asking to leave it off, and asking for it as an extra.

    Every order line counts, delivered or not; an id listed twice on one
    line counts once.  Lines are first counted per distinct list text, so the
    list parsing runs once per spelling, not once per pizza.
    """
    def per_topping(col: str, name: str) -> DataFrame:
        texts = clean_lines(order_lines).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        ids = texts.select("_n", F.explode(id_array(col)).alias("topping_id"))
        return ids.groupBy("topping_id").agg(F.sum("_n").alias(name))

    return (toppings.join(per_topping("exclusions", "_excluded"), "topping_id", "left")
            .join(per_topping("extras", "_added"), "topping_id", "left")
            .select("topping_id", "topping_name",
                    F.coalesce("_excluded", F.lit(0)).cast("bigint").alias("times_excluded"),
                    F.coalesce("_added", F.lit(0)).cast("bigint").alias("times_added")))


TOPPING_MODIFICATION_COUNTS_SQL = f"""
WITH l AS ({q.CLEAN_LINES}),
x AS (SELECT unnest({q.id_list('exclusions')}) AS topping_id FROM l),
a AS (SELECT unnest({q.id_list('extras')}) AS topping_id FROM l)
SELECT t.topping_id, t.topping_name,
       (SELECT COUNT(*) FROM x WHERE x.topping_id = t.topping_id) AS times_excluded,
       (SELECT COUNT(*) FROM a WHERE a.topping_id = t.topping_id) AS times_added
FROM toppings t
"""


def _names_of(ids_col: str, toppings: DataFrame, combos: DataFrame, key: list[str]) -> DataFrame:
    """Known topping names of an id list, sorted and joined with ', ' ('' if none)."""
    ids = combos.select(*key, F.explode_outer(id_array(ids_col)).alias("topping_id"))
    named = ids.join(toppings, "topping_id", "left")
    return named.groupBy(*key).agg(
        F.array_join(F.sort_array(F.collect_list("topping_name")), ", ").alias(f"_{ids_col}"))


def order_item_labels(order_lines: DataFrame, pizza_types: DataFrame,
                      toppings: DataFrame) -> DataFrame:
    """One kitchen-ticket label per ordered pizza, such as
    'Meatlovers - Exclude Beef, Cheese - Extra Bacon'.

    Names within a part are sorted; ids absent from ``toppings`` are left out
    and a part with no known topping is omitted.  The label is NULL when the
    pizza id is NULL or unknown.  Labels are built once per distinct
    (pizza, exclusions, extras) combination and joined back to the lines.
    """
    key = ["pizza_id", "exclusions", "extras"]
    lines = clean_lines(order_lines)
    combos = lines.select(*key).distinct()
    labels = (combos.join(pizza_types, "pizza_id", "left")
              .join(_names_of("exclusions", toppings, combos, key), key)
              .join(_names_of("extras", toppings, combos, key), key))
    label = F.concat(
        F.col("pizza_name"),
        F.when(F.col("_exclusions") != "", F.concat(F.lit(" - Exclude "), F.col("_exclusions")))
        .otherwise(F.lit("")),
        F.when(F.col("_extras") != "", F.concat(F.lit(" - Extra "), F.col("_extras")))
        .otherwise(F.lit("")))
    labels = labels.select(*key, label.alias("label")).alias("b")
    return (lines.alias("l")
            .join(labels, [F.col(f"l.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key], "left")
            .select("l.order_id", "l.customer_id", "l.pizza_id", "l.order_time", "b.label"))


ORDER_ITEM_LABELS_SQL = f"""
WITH l AS ({q.CLEAN_LINES}),
c AS (SELECT DISTINCT pizza_id, exclusions, extras FROM l),
n AS (SELECT c.pizza_id, c.exclusions, c.extras, p.pizza_name,
        coalesce((SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_name)
                  FROM toppings t WHERE list_contains({q.id_list('c.exclusions')}, t.topping_id)),
                 '') AS ex,
        coalesce((SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_name)
                  FROM toppings t WHERE list_contains({q.id_list('c.extras')}, t.topping_id)),
                 '') AS ad
      FROM c LEFT JOIN pizza_types p ON c.pizza_id = p.pizza_id)
SELECT l.order_id, l.customer_id, l.pizza_id, l.order_time,
       n.pizza_name || CASE WHEN n.ex <> '' THEN ' - Exclude ' || n.ex ELSE '' END
                    || CASE WHEN n.ad <> '' THEN ' - Extra ' || n.ad ELSE '' END AS label
FROM l JOIN n ON l.pizza_id IS NOT DISTINCT FROM n.pizza_id AND l.exclusions = n.exclusions
             AND l.extras = n.extras
"""
