"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue up in shuffled order.  A document finishes at the
virtual time (words served so far from its source) / (weight of the source),
and the mix serves documents by finish time until its budget is spent.  Small
sources may be served again, up to a number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.columns import bind


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   passes: int = 3) -> DataFrame:
    """(source, source_size, weight, target) for every source.

    Sources in code-point order, NULL last, take the weights in turn.  Targets
    share the words of all sources by weight; none exceeds ``passes`` times its
    source, and what it cannot use is shared again among the others.  That is
    the state of the queues at the virtual time ``now`` when the budget is
    spent.  The windows here see one row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = totals.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
        .alias("weight"))
    emptied = (F.lit(passes) * F.col("source_size")) / F.col("weight")
    queue = Window.orderBy(emptied, F.col("source").asc_nulls_last())
    before = queue.rowsBetween(Window.unboundedPreceding, -1)
    after = queue.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    timed = ranked.select(
        "*", emptied.alias("emptied"),
        ((F.sum("source_size").over(everything)
          - F.coalesce(F.sum(F.lit(passes) * F.col("source_size")).over(before), F.lit(0)))
         / F.sum("weight").over(after)).alias("level"))
    now = F.max(F.when(F.col("level") <= F.col("emptied"), F.col("level"))).over(everything)
    return timed.select("source", "source_size", "weight", F.least(
        F.lit(float(passes)) * F.col("source_size"), F.col("weight") * now).alias("target"))


def schedule(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
             weights: tuple[float, ...] = (5.0, 2.0, 1.0), passes: int = 3, seed: int = 17) -> DataFrame:
    """Every document with the number of times the mix takes it.

    Returns ``row`` (the document's own columns), ``size``, ``source_size``,
    ``target``, ``copies`` (0 to ``passes``) and ``finish``, the virtual time
    of its first copy.  A document that straddles the end of the budget is
    taken if more than half of it fits, so a source misses its target by half
    a document at most.  The order is a seeded hash of the id, so reruns
    agree; repeated rows are separate documents.  Empty documents have size 0
    and a source without words is taken once.

    Running totals are built in two steps, within hash ranges and across
    them, so no task sorts more than a small part of even the largest source.
    All that is known of a source and its ranges is looked up by the key of the
    running totals, so the documents themselves are shuffled once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("place"), size.cast("long").alias("size"))
    # 65,536 ranges of the hash; a key without NULLs lets the join below keep the partitions of the window.
    keyed = rows.withColumn("range", F.shiftright("place", 48)).withColumn(
        "queue", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    ranges = keyed.groupBy("source", "queue", "range").agg(F.sum("size").alias("size"))
    targets = source_targets(ranges.select("source", "size"), weights, passes)
    earlier = (Window.partitionBy("queue").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranges.select("source", "queue", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    known = (offsets.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("queue", "range", "offset", "source_size", "weight", "target"))
    within = (Window.partitionBy("queue", "range").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    served = (keyed.withColumn("served", F.sum("size").over(within)).join(known, ["queue", "range"])
              .withColumn("served", F.col("served") + F.col("offset")))
    reached = F.floor((F.col("target") - F.col("served") + F.col("size") / 2) / F.col("source_size")) + 1
    return served.select(
        "row", "size", "source_size", "target", "weight",
        F.when(F.col("source_size") == 0, 1)
        .otherwise(F.greatest(F.lit(0), F.least(F.lit(passes), reached))).cast("int").alias("copies"),
        (F.col("served") / F.col("weight")).alias("finish"))


def mix_sources(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mixed documents in serving order, repeated ones included, with the columns of ``docs``."""
    taken = schedule(docs, size, **options).where("copies > 0")
    copies = taken.select("row", bind(F.struct("finish", "source_size", "weight", "copies"), lambda t: F.transform(
        F.sequence(F.lit(0), t["copies"] - 1),
        lambda k: t["finish"] + k * t["source_size"] / t["weight"])).alias("times"))
    served = copies.select("row", F.explode("times").alias("finish"))
    ordered = served.repartitionByRange("finish").sortWithinPartitions("finish")
    return ordered.select(*(F.col("row")[name].alias(name) for name in docs.columns))
