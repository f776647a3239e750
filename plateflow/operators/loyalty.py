"""Building blocks of the loyalty analytics.

A purchase row is one plate: identical rows are quantities and are never
deduplicated.  "Priced" purchases are those whose product is on the menu.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def priced_purchases(purchases: DataFrame, menu: DataFrame, dated: bool = False) -> DataFrame:
    """Purchases joined to their menu row; NULL or unknown products drop out.

    Returns customer_id, order_date, product_id, product_name, price.  With
    ``dated=True`` rows without an order_date are left out too; that filter
    reaches the Parquet scan.  The menu is a small dimension, so the planner
    broadcasts it by its measured size instead of shuffling the purchases.
    """
    if dated:
        purchases = purchases.where(F.col("order_date").isNotNull())
    return (purchases.join(menu.select("product_id", "product_name", "price"), "product_id")
            .select("customer_id", "order_date", "product_id", "product_name", "price"))


def counted_purchases(purchases: DataFrame, menu: DataFrame, dated: bool = False) -> DataFrame:
    """Priced purchases with one row per customer, date and dish id, and its number of ``plates``.

    Counting comes first, so a customer code that very many rows share, such
    as the till's walk-in code, is down to one row per day and dish before any
    join by customer.
    """
    if dated:
        purchases = purchases.where(F.col("order_date").isNotNull())
    counts = purchases.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias("plates"))
    return (counts.join(menu.select("product_id", "product_name", "price"), "product_id")
            .select("customer_id", "order_date", "product_id", "product_name", "price", "plates"))


def member_join_dates(memberships: DataFrame) -> DataFrame:
    """One row per member: customer_id and the earliest non-NULL join_date.

    Resent and repeated enrolments collapse to the first date; a customer with
    only NULL dates is not a member.
    """
    return (memberships.where(F.col("join_date").isNotNull())
            .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def base_points(price: Column, product_name: Column, bonus_product: str,
                rate: int = 10, multiplier: int = 2) -> Column:
    """Points of one plate: price * rate, times ``multiplier`` for the bonus dish.

    The bonus name is compared exactly, so every id carrying it qualifies.
    NULL prices score NULL, which sums ignore.
    """
    points = price.cast("bigint") * rate
    return F.when(product_name == F.lit(bonus_product), points * multiplier).otherwise(points)


def promo_points(price: Column, product_name: Column, order_date: Column, join_date: Column,
                 bonus_product: str, rate: int = 10, multiplier: int = 2,
                 promo_days: int = 7) -> Column:
    """Points under the first-week promotion: every dish earns ``multiplier`` times
    from the join date through ``promo_days - 1`` days later; otherwise the bonus
    dish rule applies.  Multipliers never stack.
    """
    in_promo = order_date.between(join_date, F.date_add(join_date, promo_days - 1))
    doubled = price.cast("bigint") * (rate * multiplier)
    return F.when(in_promo, doubled).otherwise(
        base_points(price, product_name, bonus_product, rate, multiplier))


def flag_membership(priced: DataFrame, join_dates: DataFrame) -> DataFrame:
    """Dated priced purchases with the buyer's join date and a Y/N member flag.

    ``member`` is 'Y' when the buyer joined on or before the order date.  The
    join to members is a left join, so non-members keep their rows with a
    NULL join_date.
    """
    dated = priced.where(F.col("order_date").isNotNull())
    return (dated.join(join_dates, "customer_id", "left")
            .withColumn("member", F.when(F.col("join_date") <= F.col("order_date"), "Y")
                        .otherwise("N")))


def rank_by_date(priced: DataFrame, join_dates: DataFrame, among_members: bool) -> DataFrame:
    """Dated priced purchases with the ``member`` flag and, on member rows, ``rnk``.

    ``rnk`` is 1 + the number of the customer's rows with an earlier
    order_date; ``among_members`` counts only rows flagged Y.  That equals
    ``RANK() OVER (PARTITION BY customer ORDER BY order_date)``, but members
    are joined and totals run over one row per customer and day, and the
    result joins back on both.  A customer holding a third of all rows is
    spread over their days instead of being joined and sorted by one task.
    """
    days = flag_membership(priced.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n")),
                           join_dates)
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, -1)
    is_member = F.col("member") == "Y"
    counted = F.when(is_member, F.col("_n")) if among_members else F.col("_n")
    ranks = days.select("customer_id", "order_date", F.col("member").alias("_member"), F.when(
        is_member, F.coalesce(F.sum(counted).over(before), F.lit(0)) + 1).cast("int").alias("rnk"))
    return (priced.where(F.col("order_date").isNotNull()).join(ranks, ["customer_id", "order_date"], "left")
            .withColumn("member", F.coalesce("_member", F.lit("N"))).drop("_member"))
