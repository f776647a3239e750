"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import deal_evenly


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Move links to the smallest neighbour of the node they start from.

    With ``both_ways`` a node's larger neighbours move to the smallest node
    around it; otherwise its smaller neighbours and itself do.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = (links.where("b > a").join(deal_evenly(nearest), "a")
                 .select(F.col("root").alias("a"), "b"))
    else:
        # Links point from the smaller node a to the larger node b.
        nearest = links.groupBy("b").agg(F.min("a").alias("root"))
        moved = (links.join(deal_evenly(nearest), "b").select(F.col("root").alias("r"), "a", "b")
                 .select(F.explode(F.array(F.struct(F.col("r").alias("a"), F.col("a").alias("b")),
                                           F.struct(F.col("r").alias("a"), F.col("b").alias("b"))))
                         .alias("link")).select("link.*"))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is its component's smallest node.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Links are
    re-hung on ever smaller neighbours until every node hangs directly on its
    root, which takes a number of rounds logarithmic in the component's size.
    Each round is checkpointed, so a lost executor costs one round at most.
    No links give no rows; self-links and NULL ends are ignored.
    """
    links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        links = _hang_on_smallest(_hang_on_smallest(links, True), False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return roots.union(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
