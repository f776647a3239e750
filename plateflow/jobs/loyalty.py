"""Restaurant and loyalty jobs over ``purchases``, ``menu`` and ``memberships``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.plans import loyalty as plan
from plateflow.plans import quality, recommendations
from plateflow.sources import Sources
from plateflow.sources.catalog import publish


def customer_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total price paid per customer."""
    s = Sources(spark, source_dir)
    return plan.customer_spend(s.purchases(), s.menu())


def customer_visit_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct days each customer bought something."""
    return plan.customer_visit_days(Sources(spark, source_dir).purchases())


def first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dish bought on each customer's first purchase date."""
    s = Sources(spark, source_dir)
    return plan.first_purchase(s.purchases(), s.menu())


def best_selling_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most purchased dish name and its purchase count."""
    s = Sources(spark, source_dir)
    return plan.best_selling_product(s.purchases(), s.menu(), k=1)


def customer_favourite(spark: SparkSession, source_dir: str) -> DataFrame:
    """One most-bought dish per customer."""
    s = Sources(spark, source_dir)
    return plan.customer_favourite(s.purchases(), s.menu())


def first_purchase_after_joining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes on each member's first purchase date strictly after joining."""
    s = Sources(spark, source_dir)
    return plan.first_purchase_after_joining(s.purchases(), s.menu(), s.memberships())


def last_purchase_before_joining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes on each member's last purchase date strictly before joining."""
    s = Sources(spark, source_dir)
    return plan.last_purchase_before_joining(s.purchases(), s.menu(), s.memberships())


def pre_membership_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plates and spend of each member before joining."""
    s = Sources(spark, source_dir)
    return plan.pre_membership_totals(s.purchases(), s.menu(), s.memberships())


def loyalty_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per customer, sushi earning double."""
    s = Sources(spark, source_dir)
    return plan.loyalty_points(s.purchases(), s.menu(), bonus_product="sushi")


def loyalty_points_inline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per customer as one conditional sum (same values as loyalty_points)."""
    s = Sources(spark, source_dir)
    return plan.loyalty_points_inline(s.purchases(), s.menu(), bonus_product="sushi")


def promo_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members' January 2021 points under the first-week double-points promotion."""
    s = Sources(spark, source_dir)
    return plan.promo_points(s.purchases(), s.menu(), s.memberships(), month="2021-01-01",
                             bonus_product="sushi")


def membership_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase flagged Y or N by membership on its date."""
    s = Sources(spark, source_dir)
    return plan.membership_flag(s.purchases(), s.menu(), s.memberships())


def member_purchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member purchases ranked by date."""
    s = Sources(spark, source_dir)
    return plan.member_purchase_rank(s.purchases(), s.menu(), s.memberships())


def member_lifetime_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """All purchases ranked by date, shown on member purchases."""
    s = Sources(spark, source_dir)
    return plan.member_lifetime_rank(s.purchases(), s.menu(), s.memberships())


def customer_loyalty_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per customer."""
    s = Sources(spark, source_dir)
    return plan.customer_loyalty_summary(s.purchases(), s.menu(), s.memberships())


def member_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members' spending and visits before and after joining."""
    s = Sources(spark, source_dir)
    return plan.member_before_after(s.purchases(), s.menu(), s.memberships())


def monthly_member_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members' promotion points per calendar month."""
    s = Sources(spark, source_dir)
    return plan.monthly_member_points(s.purchases(), s.menu(), s.memberships())


def member_conversion_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first purchase to joining, per member."""
    s = Sources(spark, source_dir)
    return plan.member_conversion_lag(s.purchases(), s.memberships())


def repeat_visit_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visit days and gaps between visits per customer."""
    return plan.repeat_visit_gaps(Sources(spark, source_dir).purchases())


def points_balance_at_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members' cumulative promotion points at the end of January 2021."""
    s = Sources(spark, source_dir)
    return plan.points_balance_at_month_end(s.purchases(), s.menu(), s.memberships(),
                                            month="2021-01-01")


def product_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plates and revenue per dish and day."""
    s = Sources(spark, source_dir)
    return plan.product_daily_sales(s.purchases(), s.menu())


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets holding both of two different dishes."""
    s = Sources(spark, source_dir)
    return plan.product_pair_counts(s.purchases(), s.menu())


def approx_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best-selling dish names for a dashboard."""
    s = Sources(spark, source_dir)
    return plan.approx_best_sellers(s.purchases(), s.menu(), k=10)


def dish_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five untried dishes per customer, by what buyers of their dishes buy."""
    s = Sources(spark, source_dir)
    return recommendations.dish_recommendations(s.purchases(), s.menu(), k=5)


def validate_loyalty_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rows of the restaurant's tables breaking a rule; return rows per rule."""
    s = Sources(spark, source_dir)
    bad = quality.loyalty_violations(s.purchases(), s.menu(), s.memberships())
    return quality.rule_counts(spark, publish(spark, bad, "loyalty", "quarantine"), quality.LOYALTY_RULES)
