"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

1. Every text becomes a fingerprint of 64 bits.  Documents with the same
   fingerprint are one row from here on, however many there are.
2. Each fingerprint gets its Hamming distances to a set of reference
   fingerprints, the pivots.  Fingerprints at most ``bits`` apart differ by no
   more than that in any of these distances.
3. Fingerprints that agree on all but ``bits`` of their blocks are paired.
   Pairs with a larger difference in any pivot distance are discarded and the
   survivors verified.
4. A dense neighbourhood, such as thousands of near copies, would make too many
   pairs.  Its members get pivots of their own: all fingerprints one bit away
   from a member.  Two members are at most two bits apart exactly when some
   pivot is at most one bit from both, and no pivot has more than 65 such
   members, so a neighbourhood of any size is linked without listing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import deal_evenly, with_id
from plateflow.llm.components import connected_components
from plateflow.llm.hashing import small_batches
from plateflow.llm.words import word_blocks

BITS = 64
# Links differ in at most two bits, so two of four blocks always agree.
_DISTANCE, _BLOCKS = 2, 4


def simhash(text: bytes, width: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text: a bit is set if more than half of its shingles' hashes set it.

    Shingles are runs of ``width`` words, repeats included; a shorter text is
    one shingle, and a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    ones, count, words = np.zeros(BITS, np.int64), 0, []
    for words, _ in word_blocks(text.lower(), width - 1):
        line = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        if len(words) < width:
            continue
        hashes = np.array([xxh64_intdigest(line[a:b], seed)
                           for a, b in zip(starts.tolist(), ends[width - 1:].tolist())], np.uint64)
        for at in range(0, len(hashes), 1 << 16):
            block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        count += len(hashes)
    if count == 0:
        return xxh64_intdigest(b" ".join(words), seed) if words else 0
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprint_documents(docs: DataFrame, width: int = 3) -> DataFrame:
    """(id, fingerprint) of every row of ``docs`` (id, text); the fingerprint is a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = np.array([simhash((text or "").encode(), width) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.mapInArrow(run, with_id(docs, "fingerprint long"))


def _differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def pivot_distances(fingerprint: Column, pivots: int) -> Column:
    """Hamming distances to ``pivots`` fixed random fingerprints, as an array of bytes."""
    references = np.random.default_rng(11).integers(-1 << 63, (1 << 63) - 1, pivots, dtype=np.int64)
    return F.array(*(_differing_bits(fingerprint, F.lit(int(p))).cast("byte") for p in references))


def _blocks() -> Column:
    """The parts of a fingerprint that a linked one may share whole, each with its number."""
    size = BITS // _BLOCKS
    masks = [sum(((1 << size) - 1) << (size * k) for k in kept)
             for kept in combinations(range(_BLOCKS), _BLOCKS - _DISTANCE)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]
    return F.explode(F.array(*(F.struct(F.lit(k).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value"))
                               for k, mask in enumerate(signed))))


def _paired(members: DataFrame, pivots: int) -> DataFrame:
    """Links between members of the same block value that pass the pivot table and the final check."""
    rows = members.withColumn("distances", pivot_distances(F.col("fingerprint"), pivots))
    other = rows.toDF("block", "b", "distances_b")
    apart = F.array_max(F.zip_with("distances", "distances_b", lambda x, y: F.abs(x - y)))
    return (rows.withColumnRenamed("fingerprint", "a").join(other, "block").where("a < b")
            .where(apart <= _DISTANCE).where(_differing_bits(F.col("a"), F.col("b")) <= _DISTANCE)
            .select("a", "b"))


def _linked_by_neighbours(members: DataFrame) -> DataFrame:
    """Links that join all members at most two bits apart, through the fingerprints one bit from both."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << k if k < BITS - 1 else -1 << k) for k in range(BITS)))
    near = members.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pivot"))
    around = near.groupBy("pivot").agg(F.array_sort(F.collect_list("fingerprint")).alias("around"))
    return (around.where(F.size("around") > 1)
            .select(F.col("around")[0].alias("a"), F.explode(F.slice("around", 2, BITS)).alias("b")).distinct())


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                       pivots: int = 32, pair_up_to: int = 64) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Words are runs between ASCII white space with A-Z folded to a-z.  Documents
    whose fingerprints differ in at most two bits are linked, and
    ``component_id`` is the smallest id that links lead to.  NULL, empty and
    blank texts have fingerprint 0 and are linked like any other.  Repeated
    rows fall into one group; a NULL id never names a group that has another id.
    Other columns are not read.  ``pivots`` is the number of reference
    fingerprints, ``pair_up_to`` the most members of a block value that are paired.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = fingerprint_documents(docs, width).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    members = prints.select("fingerprint", _blocks().alias("block"))
    shared = members.groupBy("block").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = members.join(deal_evenly(shared), "block").select("block", "fingerprint", "size").checkpoint()
    few = sized.where(F.col("size") <= pair_up_to).select("block", "fingerprint")
    many = sized.where(F.col("size") > pair_up_to).select("fingerprint").distinct()
    roots = connected_components(_paired(few, pivots).union(_linked_by_neighbours(many)))
    grouped = (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(deal_evenly(smallest), "root").select("fingerprint", "component_id")
    return rows.join(deal_evenly(named), "fingerprint").select("id", "fingerprint", "component_id")
