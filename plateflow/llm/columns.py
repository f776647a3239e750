"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# A word is a run of characters other than the six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    An expression used inside a lambda is evaluated for every element; bound
    this way it becomes a lambda variable, which is only read.
    """
    return F.transform(F.array(value), body)[0]


# Arrays that grow inside ``aggregate`` are copied at every step, so long ones are built from blocks of this size.
BLOCK = 256


def blocks_of(values: Column) -> Column:
    """A non-empty array cut into arrays of ``BLOCK`` elements, the last one shorter."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                       lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))


def running_totals(values: Column) -> Column:
    """For every element of an array of ints, the sum of all up to and including it."""
    def add(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(F.element_at(totals, -1) + value))

    def join(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, block: add(acc, F.element_at(block, -1)))
        return bind(before, lambda offsets: F.flatten(F.transform(blocks, lambda block, k: F.transform(
            F.slice(block, 2, BLOCK), lambda total: total + F.get(offsets, k)))))

    totals = F.transform(blocks_of(values), lambda block: F.aggregate(block, F.array(F.lit(0)), add))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(bind(totals, join))


def split_words(text: Column) -> Column:
    """The words of a text in order; empty for NULL and for text without words."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return (F.when(trimmed.isNull() | (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, SPACE_RUN)))


def count_words(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.size(split_words(text)).cast("long")


def deal_evenly(df: DataFrame) -> DataFrame:
    """Deal rows round-robin, forgetting how they were partitioned.

    A join of the result shuffles both of its sides, which lets adaptive
    execution split the partition of a key that very many rows share.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions)


def with_id(rows: DataFrame, columns: str) -> StructType:
    """The schema of the ``id`` column of ``rows`` followed by the given columns."""
    return StructType([StructField("id", rows.schema["id"].dataType), *StructType.fromDDL(columns).fields])
