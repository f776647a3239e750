"""Bounded samples of labelled text for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_per_label(rows: DataFrame, label_col: str, id_col: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by a hash of the id.

    One narrow pass counts the labels, whose number must be small; then a
    plain filter takes the share of each, so nothing is sorted or shuffled.
    """
    counts = rows.groupBy(label_col).count().collect()
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*(part for row in counts for part in (
        F.lit(row[0]), F.lit(min(1.0, per_label / row[1])))))
    draw = F.xxhash64(F.lit(5), id_col) / F.lit(2.0 ** 64) + 0.5
    return rows.where(draw <= F.element_at(shares, F.col(label_col)))
