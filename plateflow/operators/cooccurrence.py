"""Counting how often two items share a basket, without listing pairs per basket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Baskets multiplied per matrix product inside one task.
_CHUNK = 4096


def basket_pair_counts(rows: DataFrame, basket_cols: list[str], item_col: str) -> DataFrame:
    """(item_a, item_b, baskets) for item pairs item_a < item_b sharing a basket.

    A basket is one value of ``basket_cols``; an item repeated in a basket
    counts once.
    """
    return set_pair_counts(rows.groupBy(*basket_cols).agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def set_pair_counts(sets: DataFrame) -> DataFrame:
    """(item_a, item_b, baskets) from one row per basket with its sorted distinct ``items``.

    Identical sets are counted together (a partial aggregate, so a very common
    set is no hot spot), and each task multiplies a basket-by-item matrix by
    its transpose.  The item universe (the menu) bounds every task's output.
    """
    # Defined here so that it is shipped to the Python workers by value: the
    # workers need numpy and pandas, not this package.
    def _pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each Arrow batch of (items, weight), the co-occurrence counts of item pairs.

        The batch becomes a 0/1 basket-by-item matrix B; B^T diag(w) B holds, for
        every item pair, the weighted number of baskets containing both.  Only its
        upper triangle (item a < item b) is emitted, so a task sends at most one
        row per item pair it saw, however many baskets it read.
        """
        for pdf in batches:
            for start in range(0, len(pdf), _CHUNK):
                part = pdf.iloc[start:start + _CHUNK]
                lengths = part["items"].map(len).to_numpy()
                if lengths.sum() == 0:
                    continue
                flat = np.concatenate([np.asarray(v, dtype=np.int64) for v in part["items"]])
                ids, column = np.unique(flat, return_inverse=True)
                row = np.repeat(np.arange(len(part)), lengths)
                basket = np.zeros((len(part), len(ids)), dtype=np.int64)
                basket[row, column] = 1
                weights = part["weight"].to_numpy(dtype=np.int64)
                together = (basket * weights[:, None]).T @ basket
                a, b = np.triu_indices(len(ids), 1)
                counts = together[a, b]
                keep = counts > 0
                if keep.any():
                    yield pd.DataFrame({"item_a": ids[a][keep], "item_b": ids[b][keep],
                                        "baskets": counts[keep]})

    weighted = (sets.where(F.size("items") >= 2).groupBy("items")
                .agg(F.count(F.lit(1)).alias("weight")))
    partial = weighted.mapInPandas(_pair_counts, "item_a long, item_b long, baskets long")
    return partial.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))
