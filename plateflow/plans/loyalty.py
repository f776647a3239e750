"""Customer and loyalty analytics of the restaurant.

Inputs are the ``purchases``, ``menu`` and ``memberships`` tables.  A
customer's join date is their earliest non-NULL enrolment date.  Customer
codes are compared exactly.  The till's shared walk-in code can hold a large
share of all rows, so per-customer work is either a partial aggregate or runs
over customer-days, never one sorted partition per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.calendar import month_start
from plateflow.operators.loyalty import (base_points, counted_purchases, flag_membership,
                                         member_join_dates, priced_purchases,
                                         promo_points as promo_score, rank_by_date)

# Shared SQL fragments of the reference statements below.
PRICED_SQL = ("SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price "
              "FROM purchases p JOIN menu m ON p.product_id = m.product_id")
JOIN_DATES_SQL = ("SELECT customer_id, MIN(join_date) AS join_date FROM memberships "
                  "WHERE join_date IS NOT NULL GROUP BY customer_id")
PROMO_SCORE_SQL = """CASE WHEN order_date BETWEEN join_date AND join_date + INTERVAL 6 DAY
                THEN CAST(price AS BIGINT) * 20
              WHEN product_name = 'sushi' THEN CAST(price AS BIGINT) * 20
              ELSE CAST(price AS BIGINT) * 10 END"""


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price paid per customer over priced purchases."""
    return (priced_purchases(purchases, menu).groupBy("customer_id")
            .agg(F.sum("price").cast("bigint").alias("total_spent")))


CUSTOMER_SPEND_SQL = f"""
WITH priced AS ({PRICED_SQL})
SELECT customer_id, CAST(SUM(price) AS BIGINT) AS total_spent FROM priced GROUP BY customer_id
"""


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL purchase dates per customer, whatever the product."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").alias("days_visited")))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited FROM purchases GROUP BY customer_id
"""


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every priced purchase on each customer's earliest purchase date, repeats kept.

    The earliest date is an aggregate joined back on (customer_id, order_date)
    rather than a per-customer window, so a huge customer does not sort in
    one task.
    """
    priced = priced_purchases(purchases, menu, dated=True)
    firsts = priced.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return (priced.join(firsts, ["customer_id", "order_date"])
            .select("customer_id", "product_name", "order_date"))


FIRST_PURCHASE_SQL = f"""
WITH priced AS ({PRICED_SQL} WHERE p.order_date IS NOT NULL),
firsts AS (SELECT customer_id, MIN(order_date) AS order_date FROM priced GROUP BY customer_id)
SELECT p.customer_id, p.product_name, p.order_date
FROM priced p JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.order_date
"""


def best_selling_product(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` dish names bought most often; ties go to the smaller name."""
    return (priced_purchases(purchases, menu).groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("times_sold"))
            .orderBy(F.desc("times_sold"), F.asc("product_name")).limit(k))


BEST_SELLING_PRODUCT_SQL = f"""
WITH priced AS ({PRICED_SQL})
SELECT product_name, COUNT(*) AS times_sold FROM priced GROUP BY product_name
ORDER BY times_sold DESC, product_name ASC LIMIT 1
"""


def customer_favourite(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One most-bought dish name per customer, counting dated rows; ties to the smaller name.

    Counting first leaves at most one row per customer and dish name, so the
    ranking window stays small however many rows a customer has.
    """
    counts = (priced_purchases(purchases, menu).groupBy("customer_id", "product_name")
              .agg(F.count("order_date").alias("_n")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("_n"), F.asc("product_name"))
    return (counts.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
            .select("product_name", "customer_id"))


CUSTOMER_FAVOURITE_SQL = f"""
WITH priced AS ({PRICED_SQL}),
counts AS (SELECT customer_id, product_name, COUNT(order_date) AS n FROM priced
           GROUP BY customer_id, product_name),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, product_name)
           AS rn FROM counts)
SELECT product_name, customer_id FROM ranked WHERE rn = 1
"""


# Most row numbers that one array holds before it is expanded into rows.
_RUN = 10_000


def _purchases_around_joining(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                              after: bool, inclusive: bool) -> DataFrame:
    counts = counted_purchases(purchases, menu, dated=True)
    rows = counts.join(member_join_dates(memberships), "customer_id")
    date, joined = F.col("order_date"), F.col("join_date")
    if after:
        rows = rows.where(date >= joined if inclusive else date > joined)
        edge = rows.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    else:
        rows = rows.where(date <= joined if inclusive else date < joined)
        edge = rows.groupBy("customer_id").agg(F.max("order_date").alias("order_date"))
    picked = rows.join(edge, ["customer_id", "order_date"])
    # Output rows with the same dish name are identical apart from rn, so rn is
    # numbered from per-name counts: a running total over at most one row per
    # dish name gives each name's offset, and the count expands into
    # consecutive numbers, in runs of bounded length.  No member's rows are
    # sorted in one task.
    names = picked.groupBy("customer_id", "join_date", "order_date", "product_name").agg(
        F.sum("plates").alias("_n"))
    earlier = Window.partitionBy("customer_id").orderBy("product_name").rowsBetween(
        Window.unboundedPreceding, -1)
    names = names.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    last = F.col("_offset") + F.col("_n")
    runs = names.withColumn("_first", F.explode(F.sequence(F.col("_offset") + 1, last, F.lit(_RUN))))
    return runs.select("customer_id", "join_date", "order_date", "product_name",
                       F.lit(1).cast("int").alias("rnk"),
                       F.explode(F.sequence(F.col("_first").cast("int"),
                                            F.least(F.col("_first") + _RUN - 1, last).cast("int")))
                       .alias("rn"))


def first_purchase_after_joining(purchases: DataFrame, menu: DataFrame,
                                 memberships: DataFrame, inclusive: bool = False) -> DataFrame:
    """Each member's purchases on their first date strictly after joining.

    ``rn`` numbers a member's rows by dish name.  ``inclusive=True`` counts
    the join date itself as after joining.
    """
    return _purchases_around_joining(purchases, menu, memberships, True, inclusive)


FIRST_PURCHASE_AFTER_JOINING_SQL = f"""
WITH priced AS ({PRICED_SQL} WHERE p.order_date IS NOT NULL),
jd AS ({JOIN_DATES_SQL}),
rows AS (SELECT p.customer_id, j.join_date, p.order_date, p.product_name
         FROM priced p JOIN jd j ON p.customer_id = j.customer_id WHERE p.order_date > j.join_date),
edge AS (SELECT customer_id, MIN(order_date) AS order_date FROM rows GROUP BY customer_id)
SELECT r.customer_id, r.join_date, r.order_date, r.product_name, CAST(1 AS INTEGER) AS rnk,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.customer_id ORDER BY r.product_name) AS INTEGER) AS rn
FROM rows r JOIN edge e ON r.customer_id = e.customer_id AND r.order_date = e.order_date
"""


def last_purchase_before_joining(purchases: DataFrame, menu: DataFrame,
                                 memberships: DataFrame) -> DataFrame:
    """Each member's purchases on their last date strictly before joining."""
    return _purchases_around_joining(purchases, menu, memberships, False, False)


LAST_PURCHASE_BEFORE_JOINING_SQL = f"""
WITH priced AS ({PRICED_SQL} WHERE p.order_date IS NOT NULL),
jd AS ({JOIN_DATES_SQL}),
rows AS (SELECT p.customer_id, j.join_date, p.order_date, p.product_name
         FROM priced p JOIN jd j ON p.customer_id = j.customer_id WHERE p.order_date < j.join_date),
edge AS (SELECT customer_id, MAX(order_date) AS order_date FROM rows GROUP BY customer_id)
SELECT r.customer_id, r.join_date, r.order_date, r.product_name, CAST(1 AS INTEGER) AS rnk,
       CAST(ROW_NUMBER() OVER (PARTITION BY r.customer_id ORDER BY r.product_name) AS INTEGER) AS rn
FROM rows r JOIN edge e ON r.customer_id = e.customer_id AND r.order_date = e.order_date
"""


def pre_membership_totals(purchases: DataFrame, menu: DataFrame,
                          memberships: DataFrame) -> DataFrame:
    """Spend, plate count and smallest dish name of each member before joining."""
    rows = (counted_purchases(purchases, menu, dated=True)
            .join(member_join_dates(memberships), "customer_id")
            .where(F.col("order_date") < F.col("join_date")))
    return rows.groupBy("customer_id").agg(
        F.min("product_name").alias("product_name"),
        F.sum(F.col("price") * F.col("plates")).cast("bigint").alias("total_spent"),
        F.sum("plates").alias("items_bought"))


PRE_MEMBERSHIP_TOTALS_SQL = f"""
WITH priced AS ({PRICED_SQL} WHERE p.order_date IS NOT NULL),
jd AS ({JOIN_DATES_SQL})
SELECT p.customer_id, MIN(p.product_name) AS product_name,
       CAST(SUM(p.price) AS BIGINT) AS total_spent, COUNT(*) AS items_bought
FROM priced p JOIN jd j ON p.customer_id = j.customer_id
WHERE p.order_date < j.join_date GROUP BY p.customer_id
"""


def loyalty_points(purchases: DataFrame, menu: DataFrame, bonus_product: str = "sushi",
                   rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Points per customer: ``rate`` per currency unit, times ``multiplier`` for the bonus dish.

    Each plate is scored first, then the scores are summed per customer.
    """
    scored = priced_purchases(purchases, menu).withColumn(
        "_points", base_points(F.col("price"), F.col("product_name"), bonus_product, rate,
                               multiplier))
    return scored.groupBy("customer_id").agg(F.sum("_points").alias("total_points"))


def loyalty_points_inline(purchases: DataFrame, menu: DataFrame, bonus_product: str = "sushi",
                          rate: int = 10, multiplier: int = 2) -> DataFrame:
    """The same points as ``loyalty_points``, written as one conditional sum per customer."""
    priced = priced_purchases(purchases, menu)
    points = F.col("price").cast("bigint") * rate
    return priced.groupBy("customer_id").agg(
        F.sum(F.when(F.col("product_name") == F.lit(bonus_product), points * multiplier)
              .otherwise(points)).alias("points"))


LOYALTY_POINTS_SQL = f"""
WITH priced AS ({PRICED_SQL})
SELECT customer_id, CAST(SUM(CASE WHEN product_name = 'sushi' THEN CAST(price AS BIGINT) * 20
                                  ELSE CAST(price AS BIGINT) * 10 END) AS BIGINT) AS total_points
FROM priced GROUP BY customer_id
"""


LOYALTY_POINTS_INLINE_SQL = f"""
SELECT customer_id, CAST(SUM(CASE WHEN product_name = 'sushi' THEN CAST(price AS BIGINT) * 20
                                  ELSE CAST(price AS BIGINT) * 10 END) AS BIGINT) AS points
FROM ({PRICED_SQL}) GROUP BY customer_id
"""


def _month_bounds(month: str):
    start = F.lit(month).cast("date")
    return start, F.add_months(start, 1)


def promo_points(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                 month: str = "2021-01-01", bonus_product: str = "sushi", rate: int = 10,
                 multiplier: int = 2, promo_days: int = 7) -> DataFrame:
    """Members' points for one month under the first-week promotion, sorted by customer.

    The month is a half-open date range on ``order_date``, which reaches the
    Parquet scan as pushed filters.
    """
    start, end = _month_bounds(month)
    in_month = purchases.where((F.col("order_date") >= start) & (F.col("order_date") < end))
    rows = counted_purchases(in_month, menu).join(member_join_dates(memberships), "customer_id")
    score = promo_score(F.col("price"), F.col("product_name"), F.col("order_date"),
                        F.col("join_date"), bonus_product, rate, multiplier, promo_days)
    return (rows.groupBy("customer_id").agg(F.sum(score * F.col("plates")).alias("points"))
            .orderBy("customer_id"))


PROMO_POINTS_SQL = f"""
WITH priced AS ({PRICED_SQL}), jd AS ({JOIN_DATES_SQL})
SELECT p.customer_id, CAST(SUM({PROMO_SCORE_SQL}) AS BIGINT) AS points
FROM priced p JOIN jd j ON p.customer_id = j.customer_id
WHERE p.order_date >= DATE '2021-01-01' AND p.order_date < DATE '2021-02-01'
GROUP BY p.customer_id ORDER BY p.customer_id
"""


def membership_flag(purchases: DataFrame, menu: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every dated priced purchase flagged Y when the buyer had joined by its date.

    ``customer_id`` comes from the membership side, so it is NULL for buyers
    who never joined.
    """
    rows = flag_membership(priced_purchases(purchases, menu, dated=True),
                           member_join_dates(memberships))
    return rows.select(F.when(F.col("join_date").isNotNull(), F.col("customer_id"))
                       .alias("customer_id"), "order_date", "product_name", "price", "member")


FLAGGED_SQL = f"""
SELECT p.customer_id AS buyer, j.customer_id AS member_id, p.order_date, p.product_name, p.price,
       CASE WHEN j.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS member
FROM ({PRICED_SQL} WHERE p.order_date IS NOT NULL) p
LEFT JOIN ({JOIN_DATES_SQL}) j ON p.customer_id = j.customer_id
"""

MEMBERSHIP_FLAG_SQL = f"""
SELECT member_id AS customer_id, order_date, product_name, price, member FROM ({FLAGGED_SQL})
"""


def member_purchase_rank(purchases: DataFrame, menu: DataFrame,
                         memberships: DataFrame) -> DataFrame:
    """Member purchases ranked by date among the customer's member purchases (1, 2, 3, 3, 5)."""
    priced = priced_purchases(purchases, menu, dated=True)
    return (rank_by_date(priced, member_join_dates(memberships), among_members=True)
            .select("customer_id", "order_date", "product_name", "price", "member", "rnk"))


MEMBER_PURCHASE_RANK_SQL = f"""
SELECT buyer AS customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y' THEN CAST(RANK() OVER (PARTITION BY buyer, member ORDER BY order_date)
            AS INTEGER) END AS rnk
FROM ({FLAGGED_SQL})
"""


def member_lifetime_rank(purchases: DataFrame, menu: DataFrame,
                         memberships: DataFrame) -> DataFrame:
    """All of a customer's purchases ranked by date, the rank shown on member rows only."""
    priced = priced_purchases(purchases, menu, dated=True)
    return (rank_by_date(priced, member_join_dates(memberships), among_members=False)
            .select("customer_id", "order_date", "product_name", "price", "member", "rnk"))


MEMBER_LIFETIME_RANK_SQL = f"""
SELECT buyer AS customer_id, order_date, product_name, price, member,
       CASE WHEN member = 'Y' THEN CAST(RANK() OVER (PARTITION BY buyer ORDER BY order_date)
            AS INTEGER) END AS rnk
FROM ({FLAGGED_SQL})
"""


def customer_loyalty_summary(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                             bonus_product: str = "sushi") -> DataFrame:
    """One profile row per purchasing customer: rows, spend, points, visits, span, join date.

    Rows are first summed per customer-day (a partial aggregate), which also
    yields the distinct visit days without a separate distinct aggregation.
    """
    scored = (purchases.join(menu.select("product_id", "product_name", "price"),
                             "product_id", "left")
              .withColumn("_points", base_points(F.col("price"), F.col("product_name"),
                                                 bonus_product)))
    daily = scored.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("_spent"),
        F.sum("_points").alias("_points"))
    summary = daily.groupBy("customer_id").agg(
        F.sum("_rows").cast("bigint").alias("purchase_rows"),
        F.sum("_spent").cast("bigint").alias("total_spent"),
        F.sum("_points").cast("bigint").alias("total_points"),
        F.count("order_date").alias("days_visited"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"))
    return summary.join(member_join_dates(memberships), "customer_id", "left")


CUSTOMER_LOYALTY_SUMMARY_SQL = f"""
WITH scored AS (
  SELECT p.customer_id, p.order_date, m.price,
         CASE WHEN m.product_name = 'sushi' THEN CAST(m.price AS BIGINT) * 20
              ELSE CAST(m.price AS BIGINT) * 10 END AS points
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id),
s AS (SELECT customer_id, COUNT(*) AS purchase_rows, CAST(SUM(price) AS BIGINT) AS total_spent,
             CAST(SUM(points) AS BIGINT) AS total_points,
             COUNT(DISTINCT order_date) AS days_visited,
             MIN(order_date) AS first_visit, MAX(order_date) AS last_visit
      FROM scored GROUP BY customer_id)
SELECT s.*, j.join_date FROM s LEFT JOIN ({JOIN_DATES_SQL}) j ON s.customer_id = j.customer_id
"""


def member_before_after(purchases: DataFrame, menu: DataFrame,
                        memberships: DataFrame) -> DataFrame:
    """Each member's plates, spend and visit days before joining and from the join date on."""
    rows = (counted_purchases(purchases, menu, dated=True)
            .join(member_join_dates(memberships), "customer_id"))
    daily = rows.groupBy("customer_id", "join_date", "order_date").agg(
        F.sum("plates").alias("_n"), F.sum(F.col("price") * F.col("plates")).alias("_spent"))
    before = F.col("order_date") < F.col("join_date")
    aggs = []
    for side, cond in (("before", before), ("after", ~before)):
        aggs += [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")
                 .alias(f"items_{side}"),
                 F.coalesce(F.sum(F.when(cond, F.col("_spent"))), F.lit(0)).cast("bigint")
                 .alias(f"spent_{side}"),
                 F.count(F.when(cond, F.lit(1))).alias(f"days_{side}")]
    out = daily.groupBy("customer_id", "join_date").agg(*aggs)
    return out.select("customer_id", "join_date", "items_before", "spent_before", "days_before",
                      "items_after", "spent_after", "days_after")


MEMBER_BEFORE_AFTER_SQL = f"""
WITH r AS (SELECT p.customer_id, j.join_date, p.order_date, p.price,
                  p.order_date < j.join_date AS before
           FROM ({PRICED_SQL} WHERE p.order_date IS NOT NULL) p
           JOIN ({JOIN_DATES_SQL}) j ON p.customer_id = j.customer_id)
SELECT customer_id, join_date,
       COUNT(*) FILTER (WHERE before) AS items_before,
       CAST(COALESCE(SUM(price) FILTER (WHERE before), 0) AS BIGINT) AS spent_before,
       COUNT(DISTINCT order_date) FILTER (WHERE before) AS days_before,
       COUNT(*) FILTER (WHERE NOT before) AS items_after,
       CAST(COALESCE(SUM(price) FILTER (WHERE NOT before), 0) AS BIGINT) AS spent_after,
       COUNT(DISTINCT order_date) FILTER (WHERE NOT before) AS days_after
FROM r GROUP BY customer_id, join_date
"""


def monthly_member_points(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                          bonus_product: str = "sushi", rate: int = 10, multiplier: int = 2,
                          promo_days: int = 7) -> DataFrame:
    """Each member's promotion points for every month with a dated priced purchase."""
    rows = (counted_purchases(purchases, menu, dated=True)
            .join(member_join_dates(memberships), "customer_id"))
    score = promo_score(F.col("price"), F.col("product_name"), F.col("order_date"),
                        F.col("join_date"), bonus_product, rate, multiplier, promo_days)
    return (rows.groupBy("customer_id", month_start("order_date").alias("month_start"))
            .agg(F.sum(score * F.col("plates")).alias("points")))


MONTHLY_MEMBER_POINTS_SQL = f"""
WITH priced AS ({PRICED_SQL} WHERE p.order_date IS NOT NULL), jd AS ({JOIN_DATES_SQL})
SELECT p.customer_id, CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
       CAST(SUM({PROMO_SCORE_SQL}) AS BIGINT) AS points
FROM priced p JOIN jd j ON p.customer_id = j.customer_id
GROUP BY p.customer_id, month_start
"""


def member_conversion_lag(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """Days from each member's first purchase to joining, and purchases before joining."""
    joined = member_join_dates(memberships)
    daily = purchases.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    per_member = (daily.join(joined, "customer_id").groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase"),
        F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("_n")))
        .alias("_before")))
    return (joined.join(per_member, "customer_id", "left").select(
        "customer_id", "join_date", "first_purchase",
        F.datediff("join_date", "first_purchase").alias("days_to_join"),
        F.coalesce(F.col("_before"), F.lit(0)).cast("bigint").alias("purchases_before_join")))


MEMBER_CONVERSION_LAG_SQL = f"""
WITH jd AS ({JOIN_DATES_SQL})
SELECT j.customer_id, j.join_date, MIN(p.order_date) AS first_purchase,
       CAST(j.join_date - MIN(p.order_date) AS INTEGER) AS days_to_join,
       COUNT(p.order_date) FILTER (WHERE p.order_date < j.join_date) AS purchases_before_join
FROM jd j LEFT JOIN purchases p ON p.customer_id = j.customer_id
GROUP BY j.customer_id, j.join_date
"""


def repeat_visit_gaps(purchases: DataFrame) -> DataFrame:
    """Visit days per customer with the mean and the longest gap between visits.

    The gap window runs over distinct visit days, at most one row per
    customer per calendar day, so its partitions stay bounded.
    """
    days = (purchases.where(F.col("order_date").isNotNull())
            .select("customer_id", "order_date").distinct())
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(by_date)))
    out = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"),
        F.max("_gap").cast("int").alias("max_gap_days"))
    return out.select(
        "customer_id", "visit_days",
        F.when(F.col("visit_days") > 1,
               F.datediff("_last", "_first") / (F.col("visit_days") - 1)).cast("double")
        .alias("avg_gap_days"),
        "max_gap_days")


REPEAT_VISIT_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM d)
SELECT customer_id, COUNT(*) AS visit_days,
       CASE WHEN COUNT(*) > 1 THEN CAST(MAX(order_date) - MIN(order_date) AS DOUBLE) / (COUNT(*) - 1)
       END AS avg_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id
"""


def points_balance_at_month_end(purchases: DataFrame, menu: DataFrame, memberships: DataFrame,
                                month: str = "2021-01-01", bonus_product: str = "sushi",
                                rate: int = 10, multiplier: int = 2,
                                promo_days: int = 7) -> DataFrame:
    """Each member's cumulative promotion points from all purchases up to the month's end."""
    _, end = _month_bounds(month)
    upto = purchases.where(F.col("order_date") < end)
    rows = counted_purchases(upto, menu).join(member_join_dates(memberships), "customer_id")
    score = promo_score(F.col("price"), F.col("product_name"), F.col("order_date"),
                        F.col("join_date"), bonus_product, rate, multiplier, promo_days)
    return rows.groupBy("customer_id").agg(F.sum(score * F.col("plates")).alias("points"))


POINTS_BALANCE_AT_MONTH_END_SQL = f"""
WITH priced AS ({PRICED_SQL}), jd AS ({JOIN_DATES_SQL})
SELECT p.customer_id, CAST(SUM({PROMO_SCORE_SQL}) AS BIGINT) AS points
FROM priced p JOIN jd j ON p.customer_id = j.customer_id
WHERE p.order_date < DATE '2021-02-01'
GROUP BY p.customer_id
"""


def product_daily_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Plates and revenue per dish id and day."""
    return (priced_purchases(purchases, menu, dated=True)
            .groupBy("order_date", "product_id", "product_name")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.sum("price").cast("bigint").alias("revenue")))


PRODUCT_DAILY_SALES_SQL = f"""
WITH priced AS ({PRICED_SQL} WHERE p.order_date IS NOT NULL)
SELECT order_date, product_id, product_name, COUNT(*) AS units,
       CAST(SUM(price) AS BIGINT) AS revenue
FROM priced GROUP BY order_date, product_id, product_name
"""


def product_pair_counts(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Baskets (one customer on one day) holding both of two different dishes."""
    from plateflow.operators.cooccurrence import basket_pair_counts

    rows = priced_purchases(purchases, menu, dated=True)
    pairs = basket_pair_counts(rows, ["customer_id", "order_date"], "product_id")
    names = menu.select("product_id", "product_name")
    return (pairs.join(names.withColumnRenamed("product_id", "item_a")
                       .withColumnRenamed("product_name", "name_a"), "item_a")
            .join(names.withColumnRenamed("product_id", "item_b")
                  .withColumnRenamed("product_name", "name_b"), "item_b")
            .select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                    "name_a", "name_b", "baskets"))


PRODUCT_PAIR_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, order_date, product_id, product_name
           FROM ({PRICED_SQL} WHERE p.order_date IS NOT NULL))
SELECT x.product_id AS product_a, y.product_id AS product_b, x.product_name AS name_a,
       y.product_name AS name_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date
                 AND x.product_id < y.product_id
GROUP BY ALL
"""


def approx_best_sellers(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling dish names for a dashboard, with their purchase counts.

    Names come from the menu, so there are few of them: each task reduces its
    rows to one running count per name before the shuffle, which is cheaper
    than a frequency sketch and exact, well within the error a dashboard
    tolerates.
    """
    counts = (priced_purchases(purchases, menu).groupBy("product_name")
              .agg(F.count(F.lit(1)).cast("double").alias("times_sold_estimate")))
    return counts.orderBy(F.desc("times_sold_estimate"), F.asc("product_name")).limit(k)


def monthly_sales(purchases: DataFrame, menu: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per month: plates, revenue, distinct buyer codes, member plates and member share."""
    rows = flag_membership(counted_purchases(purchases, menu, dated=True), member_join_dates(memberships))
    per_buyer = rows.groupBy(month_start("order_date").alias("month_start"), "customer_id").agg(
        F.sum("plates").alias("_n"), F.sum(F.col("price") * F.col("plates")).alias("_revenue"),
        F.sum(F.when(F.col("member") == "Y", F.col("plates")).otherwise(0)).alias("_member"))
    out = per_buyer.groupBy("month_start").agg(
        F.sum("_n").cast("bigint").alias("purchases"),
        F.sum("_revenue").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_member").cast("bigint").alias("member_purchases"))
    return out.withColumn("member_share",
                          F.col("member_purchases").cast("double") / F.col("purchases"))


MONTHLY_SALES_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, COUNT(*) AS purchases,
       CAST(SUM(price) AS BIGINT) AS revenue, COUNT(DISTINCT buyer) AS customers,
       COUNT(*) FILTER (WHERE member = 'Y') AS member_purchases,
       CAST(COUNT(*) FILTER (WHERE member = 'Y') AS DOUBLE) / COUNT(*) AS member_share
FROM ({FLAGGED_SQL}) GROUP BY month_start
"""
