"""Data rules for the raw feeds: cleaning, validation and quarantine.

Validation flags every failing row with the names of the rules it breaks;
the rule counts are then read off the flagged rows, so the large feed is
scanned once and the counts come from the (small) quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.text import (bad_value, id_array, is_id_list, is_missing,
                                      parse_distance_km, parse_duration_min, parse_pickup)
from plateflow.operators.delivery import LINE_COLUMNS, TRIP_COLUMNS, clean_lines
from plateflow.plans import feeds_sql as q

ORDER_LINE_RULES = ["null_customer", "null_pizza", "unknown_pizza", "bad_exclusions",
                    "bad_extras", "unknown_topping", "order_conflict"]
COURIER_TRIP_RULES = ["repeated_row", "orphan_order", "unknown_courier", "bad_pickup",
                      "bad_distance", "bad_duration", "cancelled_with_pickup",
                      "delivered_without_distance", "pickup_before_order"]

LOYALTY_RULES = ["undated_purchase", "null_product", "unknown_product", "null_price", "similar_name",
                 "null_join_date", "repeated_membership", "conflicting_join_date"]


def cleaned_order_lines(order_lines: DataFrame) -> DataFrame:
    """The cleaned order-lines table: every row kept, missing modifications as ''."""
    return clean_lines(order_lines)


CLEAN_ORDER_LINES_SQL = q.CLEAN_LINES


CLEAN_COURIER_TRIPS_SQL = q.CLEAN_TRIPS

DELIVERED_LINES_SQL = q.DELIVERED


def _rule_array(rules: dict) -> F.Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def _texts_with_unknown_ids(order_lines: DataFrame, toppings: DataFrame, col: str) -> DataFrame:
    """Distinct well-formed list texts of ``col`` naming an id absent from ``toppings``.

    Work runs over distinct texts, not lines, and the result is a small
    lookup joined back by text.
    """
    texts = order_lines.select(F.col(col).alias("_text")).where(is_id_list("_text")).distinct()
    ids = texts.select("_text", F.explode(id_array("_text")).alias("topping_id"))
    return (ids.join(toppings.select("topping_id"), "topping_id", "left_anti")
            .select("_text").distinct())


def order_line_violations(order_lines: DataFrame, pizza_types: DataFrame,
                          toppings: DataFrame) -> DataFrame:
    """Order lines breaking at least one rule, with ``rules``: the names of those rules.

    Repeated rows each appear.
    """
    per_order = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("customer_id").alias("_with_customer"),
        F.min("customer_id").alias("_cmin"), F.max("customer_id").alias("_cmax"),
        F.min("order_time").alias("_tmin"), F.max("order_time").alias("_tmax"),
        F.count("order_time").alias("_with_time"))
    conflict = ((F.col("_cmin") != F.col("_cmax"))
                | ((F.col("_with_customer") > 0) & (F.col("_with_customer") < F.col("_rows")))
                | (F.col("_tmin") != F.col("_tmax"))
                | ((F.col("_with_time") > 0) & (F.col("_with_time") < F.col("_rows"))))
    conflicts = per_order.where(conflict).select("order_id", F.lit(True).alias("_conflict"))
    known = pizza_types.select("pizza_id", F.lit(True).alias("_known")).distinct()
    bad_exc = (_texts_with_unknown_ids(order_lines, toppings, "exclusions")
               .withColumnRenamed("_text", "exclusions").withColumn("_unknown_exc", F.lit(True)))
    bad_ext = (_texts_with_unknown_ids(order_lines, toppings, "extras")
               .withColumnRenamed("_text", "extras").withColumn("_unknown_ext", F.lit(True)))
    rows = (order_lines.join(conflicts, "order_id", "left")
            .join(known, "pizza_id", "left")
            .join(bad_exc, "exclusions", "left")
            .join(bad_ext, "extras", "left"))
    rules = {
        "null_customer": F.col("customer_id").isNull(),
        "null_pizza": F.col("pizza_id").isNull(),
        "unknown_pizza": F.col("pizza_id").isNotNull() & F.col("_known").isNull(),
        "bad_exclusions": ~is_missing("exclusions") & ~is_id_list("exclusions"),
        "bad_extras": ~is_missing("extras") & ~is_id_list("extras"),
        "unknown_topping": F.col("_unknown_exc").isNotNull() | F.col("_unknown_ext").isNotNull(),
        "order_conflict": F.col("_conflict").isNotNull(),
    }
    return (rows.withColumn("rules", _rule_array(rules)).where(F.size("rules") > 0)
            .select(*LINE_COLUMNS, "rules"))


def courier_trip_violations(courier_trips: DataFrame, order_lines: DataFrame,
                            couriers: DataFrame) -> DataFrame:
    """Distinct raw trips breaking at least one rule, with ``copies`` (identical rows
    received) and ``rules`` (names of the rules broken)."""
    distinct = courier_trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    firsts = order_lines.groupBy("order_id").agg(F.min("order_time").alias("_first"))
    registered = couriers.select("courier_id", F.lit(True).alias("_registered")).distinct()
    rows = (distinct.join(firsts, "order_id", "left")
            .join(registered, "courier_id", "left"))
    pickup = parse_pickup("pickup_time")
    distance = parse_distance_km("distance")
    rules = {
        "repeated_row": F.col("copies") > 1,
        "orphan_order": F.col("_first").isNull(),
        "unknown_courier": F.col("_registered").isNull(),
        "bad_pickup": bad_value("pickup_time", pickup),
        "bad_distance": bad_value("distance", distance),
        "bad_duration": bad_value("duration", parse_duration_min("duration")),
        "cancelled_with_pickup": ~is_missing("cancellation") & ~is_missing("pickup_time"),
        "delivered_without_distance": pickup.isNotNull() & distance.isNull(),
        "pickup_before_order": pickup < F.col("_first"),
    }
    return (rows.withColumn("rules", _rule_array(rules)).where(F.size("rules") > 0)
            .select(*TRIP_COLUMNS, "copies", "rules"))


def loyalty_violations(purchases: DataFrame, menu: DataFrame, memberships: DataFrame) -> DataFrame:
    """Rows of the restaurant's tables breaking at least one rule, with their table and ``rules``.

    Columns of the other tables are NULL.  Repeated rows each appear; only the
    copies beyond the first break ``repeated_membership``.  Names are similar
    if they differ in letter case and outer spaces at most.
    """
    def flagged(rows: DataFrame, table: str, rules: dict) -> DataFrame:
        kept = [c for c in rows.columns if not c.startswith("_")]
        return (rows.withColumn("rules", _rule_array(rules)).where(F.size("rules") > 0)
                .select(F.lit(table).alias("table_name"), *kept, "rules"))

    known = menu.select("product_id", F.lit(True).alias("_known")).distinct()
    bad_purchases = flagged(purchases.join(known, "product_id", "left"), "purchases", {
        "undated_purchase": F.col("order_date").isNull(),
        "null_product": F.col("product_id").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("_known").isNull()})
    named = menu.withColumn("_name", F.lower(F.trim("product_name")))
    shared = named.groupBy("_name").agg(F.count(F.lit(1)).alias("_sharing"))
    bad_menu = flagged(named.join(shared, "_name", "left"), "menu", {
        "null_price": F.col("price").isNull(),
        "similar_name": F.col("_sharing") > 1})
    dates = memberships.groupBy("customer_id").agg((F.min("join_date") < F.max("join_date")).alias("_conflict"))
    copies = (memberships.groupBy("customer_id", "join_date").agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))))
    bad_members = flagged(copies.join(dates, "customer_id", "left"), "memberships", {
        "null_join_date": F.col("join_date").isNull(),
        "repeated_membership": F.col("_copy") > 1,
        "conflicting_join_date": F.col("_conflict")})
    return (bad_purchases.unionByName(bad_menu, allowMissingColumns=True)
            .unionByName(bad_members, allowMissingColumns=True))


def rule_counts(spark: SparkSession, violations: DataFrame, rules: list[str],
                weights: dict[str, F.Column] | None = None) -> DataFrame:
    """Rows per rule from flagged rows, with a row (count 0) for every rule in ``rules``.

    ``weights`` maps a rule to the rows a flagged row stands for under it
    (for repeated trips: the extra copies); other rules count each row once.
    """
    exploded = violations.withColumn("rule", F.explode("rules"))
    weight = F.lit(1).cast("bigint")
    for rule, w in (weights or {}).items():
        weight = F.when(F.col("rule") == rule, w.cast("bigint")).otherwise(weight)
    counts = exploded.groupBy("rule").agg(F.sum(weight).alias("_rows"))
    names = spark.createDataFrame([(r,) for r in rules], "rule string")
    return (names.join(counts, "rule", "left")
            .select("rule", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows")))


def _sql_rule_rows(rules: list[str], source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{r}' AS rule, CAST(COUNT(*) FILTER (WHERE {r}) AS BIGINT) AS rows FROM {source}"
        for r in rules)


_SQL_IS_LIST = "regexp_matches({c}, '^ *[0-9]+ *(, *[0-9]+ *)*$')"


def _sql_unknown_ids(c: str) -> str:
    return (f"({_SQL_IS_LIST.format(c=c)} AND EXISTS (SELECT 1 FROM unnest(list_transform("
            f"string_split({c}, ','), lambda x: TRY_CAST(trim(x) AS BIGINT))) u(id) "
            f"WHERE id NOT IN (SELECT topping_id FROM toppings)))")


VALIDATE_ORDER_LINES_SQL = f"""
WITH o AS (SELECT order_id, COUNT(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '<null>')) > 1
                  OR COUNT(DISTINCT coalesce(CAST(order_time AS VARCHAR), '<null>')) > 1 AS conflict
           FROM order_lines GROUP BY order_id),
f AS (SELECT l.customer_id IS NULL AS null_customer, l.pizza_id IS NULL AS null_pizza,
             l.pizza_id IS NOT NULL AND l.pizza_id NOT IN (SELECT pizza_id FROM pizza_types)
               AS unknown_pizza,
             NOT {q.missing('l.exclusions')} AND NOT {_SQL_IS_LIST.format(c='l.exclusions')}
               AS bad_exclusions,
             NOT {q.missing('l.extras')} AND NOT {_SQL_IS_LIST.format(c='l.extras')} AS bad_extras,
             coalesce({_sql_unknown_ids('l.exclusions')}, false)
               OR coalesce({_sql_unknown_ids('l.extras')}, false) AS unknown_topping,
             o.conflict AS order_conflict
      FROM order_lines l JOIN o ON l.order_id = o.order_id)
{_sql_rule_rows(ORDER_LINE_RULES, 'f')}
"""

VALIDATE_COURIER_TRIPS_SQL = f"""
WITH d AS (SELECT order_id, courier_id, pickup_time, distance, duration, cancellation,
                  COUNT(*) AS copies
           FROM courier_trips GROUP BY ALL),
fo AS (SELECT order_id, MIN(order_time) AS first_time FROM order_lines GROUP BY order_id),
p AS (SELECT d.*, fo.first_time, {q.PICKUP} AS pk, {q.DISTANCE} AS dist, {q.DURATION} AS dur,
             c.courier_id IS NOT NULL AS registered
      FROM d LEFT JOIN fo ON d.order_id = fo.order_id
      LEFT JOIN couriers c ON d.courier_id = c.courier_id),
f AS (SELECT copies,
             copies > 1 AS repeated_row, first_time IS NULL AS orphan_order,
             NOT registered AS unknown_courier,
             NOT {q.missing('pickup_time')} AND pk IS NULL AS bad_pickup,
             NOT {q.missing('distance')} AND dist IS NULL AS bad_distance,
             NOT {q.missing('duration')} AND dur IS NULL AS bad_duration,
             NOT {q.missing('cancellation')} AND NOT {q.missing('pickup_time')}
               AS cancelled_with_pickup,
             pk IS NOT NULL AND dist IS NULL AS delivered_without_distance,
             coalesce(pk < first_time, false) AS pickup_before_order
      FROM p)
SELECT 'repeated_row' AS rule, CAST(COALESCE(SUM(copies - 1), 0) AS BIGINT) AS rows FROM d
UNION ALL
{_sql_rule_rows(COURIER_TRIP_RULES[1:], 'f')}
"""

VALIDATE_LOYALTY_TABLES_SQL = f"""
WITH p AS (SELECT order_date IS NULL AS undated_purchase, product_id IS NULL AS null_product,
                  product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)
                    AS unknown_product FROM purchases),
m AS (SELECT price IS NULL AS null_price,
             product_name IS NOT NULL AND COUNT(*) OVER (PARTITION BY lower(trim(product_name, ' '))) > 1 AS similar_name
      FROM menu),
c AS (SELECT join_date IS NULL AS null_join_date,
             ROW_NUMBER() OVER (PARTITION BY customer_id, join_date) > 1 AS repeated_membership,
             coalesce(customer_id IS NOT NULL AND MIN(join_date) OVER (PARTITION BY customer_id)
                      < MAX(join_date) OVER (PARTITION BY customer_id), false) AS conflicting_join_date
      FROM memberships)
{_sql_rule_rows(LOYALTY_RULES[:3], 'p')}
UNION ALL
{_sql_rule_rows(LOYALTY_RULES[3:5], 'm')}
UNION ALL
{_sql_rule_rows(LOYALTY_RULES[5:], 'c')}
"""
