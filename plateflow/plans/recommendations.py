"""Recommending dishes from what other customers bought together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.operators.cooccurrence import set_pair_counts
from plateflow.operators.loyalty import priced_purchases
from plateflow.plans.loyalty import PRICED_SQL

# Customers scored together, at least.
_BLOCK = 20_000


def best_untried(customers: DataFrame, shares: DataFrame, k: int) -> DataFrame:
    """(customer_id, position, dish, score): the ``k`` best dishes outside each customer's ``items``.

    ``shares`` has (dish, other, share) and a row with share 0 of each dish with
    itself.  Customers are dealt into blocks that each meet all shares, and a
    block's scores are one matrix product, so neither customer-dish pairs nor
    their sums are ever shuffled.  A block has at least as many customers as
    there are shares: the copies of the shares never outgrow the customers.
    """
    # Defined here so that it is shipped to the Python workers by value.
    def _best(block: pa.Table, related: pa.Table) -> pa.Table:
        ids, dish = np.unique(related["dish"].to_numpy(), return_inverse=True)
        share = np.zeros((len(ids), len(ids)))
        share[dish, np.searchsorted(ids, related["other"].to_numpy())] = related["share"].to_numpy()
        parts = []
        for start in range(0, block.num_rows, 4096):
            part = block.slice(start, 4096).combine_chunks()
            lengths = part["items"].combine_chunks().value_lengths().to_numpy()
            row = np.repeat(np.arange(part.num_rows), lengths)
            own = np.zeros((part.num_rows, len(ids)))
            own[row, np.searchsorted(ids, part["items"].combine_chunks().flatten().to_numpy())] = 1
            score = own @ share / lengths[:, None]
            # Whole billionths: scores are compared to nine decimals.
            compared = np.where(own > 0, -1, np.floor(score * 1e9 + 0.5))
            order = np.argsort(-compared, axis=1, kind="stable")[:, :k]
            who, position = np.nonzero(np.take_along_axis(compared, order, 1) >= 0)
            best = order[who, position]
            parts.append(pa.table({"customer_id": part["customer_id"].take(pa.array(who)),
                                   "position": (position + 1).astype(np.int32), "dish": ids[best],
                                   "score": score[who, best]}))
        return pa.concat_tables(parts) if parts else pa.table(
            {"customer_id": pa.array([], block.schema.field("customer_id").type), "position": pa.array([], pa.int32()),
             "dish": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    blocks = customers.count() // max(_BLOCK, shares.count()) + 1
    dealt = customers.select(F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).alias("block"), "customer_id", "items")
    copies = shares.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                           "dish", "other", "share")
    return dealt.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(
        _best, "customer_id string, position int, dish long, score double")


def dish_recommendations(purchases: DataFrame, menu: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dishes each customer has not tried that buyers of their dishes buy most.

    A dish's score is the mean, over the dishes the customer bought, of the
    share of their buyers who also bought it.  Dishes are compared by name; ties
    go to the smaller name, and dishes with score 0 fill up short lists.

    Each customer is one row with the set of their dishes; shares are counted
    per pair of dishes, never per pair of customers.
    """
    # One row per dish of the menu, numbered in the order of names.
    names = menu.select("product_name").where(F.col("product_name").isNotNull()).distinct().withColumn(
        "dish", F.row_number().over(Window.orderBy("product_name")).cast("bigint"))
    numbered = menu.join(names, "product_name").select("product_id", F.col("dish").alias("product_name"), "price")
    sets = (priced_purchases(purchases, numbered).select("customer_id", F.col("product_name").alias("dish")).distinct()
            .groupBy("customer_id").agg(F.array_sort(F.collect_list("dish")).alias("items")).checkpoint())
    buyers = sets.select(F.explode("items").alias("dish")).groupBy("dish").agg(F.count(F.lit(1)).alias("buyers"))
    both = F.array(F.struct(F.col("item_a").alias("dish"), F.col("item_b").alias("other")),
                   F.struct(F.col("item_b").alias("dish"), F.col("item_a").alias("other")))
    shares = (set_pair_counts(sets).select(F.explode(both).alias("pair"), "baskets").select("pair.*", "baskets")
              .join(buyers, "dish").select("dish", "other", (F.col("baskets") / F.col("buyers")).alias("share"))
              .union(buyers.select("dish", F.col("dish").alias("other"), F.lit(0.0).alias("share"))).checkpoint())
    return (best_untried(sets.where(F.col("customer_id").isNotNull()), shares, k).join(names, "dish")
            .select("customer_id", "position", "product_name", "score"))


DISH_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, product_name AS dish FROM ({PRICED_SQL})),
n AS (SELECT dish, COUNT(*) AS buyers FROM b GROUP BY dish),
p AS (SELECT x.dish, y.dish AS other, COUNT(*) AS both
      FROM b x JOIN b y ON x.customer_id IS NOT DISTINCT FROM y.customer_id GROUP BY ALL),
s AS (SELECT c.customer_id, o.dish AS product_name,
             (SELECT AVG(coalesce(p.both, 0) / n.buyers) FROM b JOIN n ON b.dish = n.dish
              LEFT JOIN p ON p.dish = b.dish AND p.other = o.dish WHERE b.customer_id = c.customer_id) AS score
      FROM (SELECT DISTINCT customer_id FROM b) c CROSS JOIN n o
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = c.customer_id AND b.dish = o.dish)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ROUND(score, 9) DESC, product_name) AS place FROM s)
SELECT customer_id, CAST(place AS INTEGER) AS position, product_name, score FROM r WHERE place <= 5
"""
