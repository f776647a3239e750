"""Merging a batch of rows into a keyed state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str,
                 preference: list[str]) -> DataFrame:
    """One row per ``key``: the batch's row where the batch has the key, else the current row.

    When a batch holds several rows for one key, the greatest by
    ``preference`` (then by the remaining columns) wins, so the result does
    not depend on row order.  This is a single aggregation keyed by ``key``
    with a map-side partial step, so even a key repeated very often is
    reduced before the shuffle.
    """
    cols = [c for c in batch.columns if c != key]
    ranked = batch.select(key, F.lit(1).alias("_generation"), *cols)
    if current is not None:
        ranked = current.select(key, F.lit(0).alias("_generation"), *cols).unionByName(ranked)
    rest = [c for c in cols if c not in preference]
    best = F.max(F.struct("_generation", *preference, *rest)).alias("_best")
    return ranked.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c)
                                                       for c in cols])
