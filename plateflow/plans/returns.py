"""How likely restaurant customers are to come back, learnt from their earlier returns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["since_last", "visits", "recent_visits", "span", "usual_gap", "overdue", "is_member"]


def visit_features(purchases: DataFrame, memberships: DataFrame, days: list[date], horizon: int = 30) -> DataFrame:
    """What is known of each customer on each of ``days``, and whether they came within ``horizon`` days after.

    One row per customer and day for customers with a purchase dated on or
    before that day.  All columns but ``returned`` look at purchases and
    memberships up to the day alone.  Purchases are first reduced to visit days,
    so the size of a shared customer code does not matter.
    """
    visits = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    joined = (memberships.where(F.col("join_date").isNotNull()).groupBy("customer_id")
              .agg(F.min("join_date").alias("join_date")))
    seen = visits.withColumn("day", F.explode(F.array(*map(F.lit, days))))
    ago = F.datediff("day", "order_date")
    known = seen.where(ago > -horizon - 1).groupBy("customer_id", "day").agg(
        F.min(F.when(ago >= 0, ago)).alias("_last"), F.max(F.when(ago >= 0, ago)).alias("_first"),
        F.count_if(ago >= 0).alias("_visits"), F.count_if((ago >= 0) & (ago < 90)).alias("_recent"),
        F.max(ago < 0).alias("returned")).where("_visits > 0").join(joined, "customer_id", "left")
    gap = (F.col("_first") - F.col("_last") + 30) / F.col("_visits")
    return known.select(
        "customer_id", "day", "returned", F.log1p("_last").alias("since_last"), F.log1p("_visits").alias("visits"),
        F.log1p("_recent").alias("recent_visits"), F.log1p(F.col("_first") - F.col("_last")).alias("span"),
        F.log1p(gap).alias("usual_gap"), F.log1p(F.col("_last") / gap).alias("overdue"),
        F.coalesce((F.col("join_date") <= F.col("day")).cast("double"), F.lit(0.0)).alias("is_member"))


def fit_return_model(purchases: DataFrame, memberships: DataFrame, cutoff: date, horizon: int = 30,
                     periods: int = 6) -> PipelineModel:
    """Logistic regression on the returns of the ``periods`` horizons that ended on or before ``cutoff``.

    One made-up return and one absence stand beside the examples, so that the
    model exists, and is never certain, when history is short or one-sided.
    """
    days = [cutoff - timedelta(days=horizon * k) for k in range(1, periods + 1)]
    past = purchases.where(F.col("order_date") <= F.lit(cutoff))
    examples = visit_features(past, memberships, days, horizon).select(*FEATURES, F.col("returned").cast("double").alias("label"))
    prior = examples.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in FEATURES], F.col("id").cast("double").alias("label"))
    table = examples.union(prior).checkpoint()
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(maxIter=50, regParam=1e-4)]).fit(table)


def score_returns(model: PipelineModel, purchases: DataFrame, memberships: DataFrame, cutoff: date,
                  horizon: int = 30) -> DataFrame:
    """(customer_id, return_probability, returned) for every customer seen on or before ``cutoff``."""
    return model.transform(visit_features(purchases, memberships, [cutoff], horizon)).select(
        "customer_id", vector_to_array("probability")[1].alias("return_probability"), "returned")
