"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact confirmation.

1. Documents with equal shingle sets collapse to one fingerprint, so a group
   of exact copies of any size costs one row from here on.
2. MinHash bands put similar fingerprints into common buckets.  Members of a
   small bucket are paired with each other; members of a large one first with
   its most central member, the one that shares buckets with the most others.
   Near copies differ from each other by their own edits, so nearly all of
   them are linked to the member with the fewest edits.
3. Signatures of a pair are compared batch by batch.  A pair is dropped as
   soon as the posterior probability that it reaches the similarity threshold
   falls below the chosen miss probability.
4. Survivors are confirmed on their full shingle sets, and linked
   fingerprints form groups.
5. Members of a large bucket that are still outside its main group are
   compared with that group and with each other, block by block.  A block only
   reports links that join groups, so no bucket is too large to be searched
   whole and no group is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import deal_evenly, with_id
from plateflow.llm.components import connected_components
from plateflow.llm.hashing import WordHasher, mix, shingle_hashes, small_batches


@dataclass(frozen=True)
class Settings:
    """How similar documents must be and how hard to look for them.

    ``percent``: smallest similarity of linked shingle sets (Jaccard), in percent.
    ``bands`` x ``rows``: MinHash values; a pair at the threshold of 85 percent
    shares none of 24 bands of 5 with probability below one in a million.
    ``miss``: probability at which a pair may be dropped before confirmation.
    ``pair_up_to``: largest bucket whose members are all paired at once.
    ``block`` and ``block_shingles``: documents, and shingles in them, that one
    task compares with as many others when a bucket is larger.
    """

    width: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 5
    miss: float = 1e-4
    pair_up_to: int = 32
    block: int = 1024
    block_shingles: int = 1 << 21


def least_matches(settings: Settings) -> dict[int, int]:
    """For each number of compared values, the matches below which a pair is dropped.

    The similarity is uniform beforehand; values are compared by one byte, so
    one in 256 differing values matches by chance.
    """
    grid = (np.arange(20000) + 0.5) / 20000
    match = grid + (1 - grid) / 256
    above = grid >= settings.percent / 100
    total = settings.bands * settings.rows
    needed = {}
    for compared in range(total // 5, total + 1, total // 5):
        needed[compared] = compared + 1
        for matches in range(compared + 1):
            log = matches * np.log(match) + (compared - matches) * np.log1p(-match)
            weight = np.exp(log - log.max())
            if weight[above].sum() >= settings.miss * weight.sum():
                needed[compared] = matches
                break
    return needed


def _slot(bits: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(bits))


def _shingled(docs: DataFrame, settings: Settings, marks: np.ndarray | None = None) -> DataFrame:
    """Fingerprint of every document with its MinHash sketch, or of the marked ones with their shingle sets.

    Unmarked documents are left out by the same Python worker that reads the
    marked ones; a step of its own would double the workers that a task needs.
    """
    width, bands, rows = settings.width, settings.bands, settings.rows
    sketch = marks is None

    def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = batch.column(2).to_numpy()
        return batch.filter(pa.array((marks[slots >> 6] >> (slots & 63) & 1).astype(bool)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        hasher = WordHasher()
        rng = np.random.default_rng(7)
        factors = rng.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
        shifts = rng.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
        for batch in small_batches(batches if sketch else map(marked, batches)):
            words, at = hasher(batch.column(1))
            ids = batch.column(0)
            fingerprints, sizes, second, third = [], [], [], []
            for i in range(len(ids)):
                shingles = shingle_hashes(words[at[i]:at[i + 1]], width)
                content = shingles.tobytes() if len(shingles) else f"empty {ids[i]}".encode()
                fingerprints.append(blake2b(content, digest_size=16).digest())
                sizes.append(len(shingles))
                if not sketch:
                    second.append(shingles.view(np.int64))
                elif len(shingles) == 0:
                    second.append(b"")
                    third.append(np.zeros(0, np.int64))
                else:
                    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
                    for k in range(0, len(shingles), 2048):
                        block = shingles[k:k + 2048, None] * factors + shifts
                        np.minimum(least, block.min(axis=0), out=least)
                    least = mix(least)
                    second.append(least.astype(np.uint8).tobytes())
                    band = np.arange(bands, dtype=np.uint64)
                    for column in least.reshape(bands, rows).T:
                        band = mix(band * np.uint64(0xD6E8FEB86659FD93) + column)
                    third.append(band.view(np.int64))
            columns = [ids, pa.array(fingerprints, pa.binary()), pa.array(sizes, pa.int64())]
            names = ["id", "fingerprint", "n_shingles"]
            if sketch:
                columns += [pa.array(second, pa.binary()), pa.array(third, pa.list_(pa.int64()))]
                names += ["sketch", "bands"]
            else:
                columns += [pa.array(second, pa.list_(pa.int64()))]
                names += ["shingles"]
            yield pa.RecordBatch.from_arrays(columns, names)

    added = "sketch binary, bands array<long>" if sketch else "shingles array<long>"
    read = docs if sketch else docs.select("id", "text", _slot(64 * len(marks)).alias("slot"))
    return read.mapInArrow(run, with_id(docs, f"fingerprint binary, n_shingles long, {added}"))


def _bucket_members(prints: DataFrame) -> DataFrame:
    """(bucket, fingerprint, size) for every bucket that fingerprints share."""
    members = prints.select("fingerprint", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(deal_evenly(sizes), "bucket")


def _candidates(members: DataFrame, settings: Settings) -> DataFrame:
    """Pairs of fingerprints (a < b) that share a bucket, each pair once."""
    small = members.where(F.col("size") <= settings.pair_up_to).select("bucket", "fingerprint")
    pairs = (small.withColumnRenamed("fingerprint", "a")
             .join(small.withColumnRenamed("fingerprint", "b"), "bucket").where("a < b").select("a", "b"))
    large = members.where(F.col("size") > settings.pair_up_to)
    shared = large.groupBy("fingerprint").agg(F.sum("size").alias("shared"))
    centres = (large.join(shared, "fingerprint").groupBy("bucket")
               .agg(F.max(F.struct("shared", "fingerprint")).alias("centre")))
    stars = (large.join(deal_evenly(centres), "bucket")
             .select(F.least("fingerprint", "centre.fingerprint").alias("a"),
                     F.greatest("fingerprint", "centre.fingerprint").alias("b")).where("a < b"))
    return pairs.union(stars).distinct()


def _sketches(column: pa.Array | pa.ChunkedArray, settings: Settings) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, settings.bands * settings.rows)


def _survivors(one: np.ndarray, two: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Rows whose two sketches stay plausible through every batch of compared values."""
    alive = np.arange(len(two))
    matches = np.zeros(len(two), np.int64)
    done = 0
    for compared, least in needed.items():
        part = slice(done, compared)
        matches[alive] += (one[alive, part] == two[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= least]
        done = compared
    return alive


def _plausible(pairs: DataFrame, prints: DataFrame, settings: Settings) -> DataFrame:
    """Pairs whose signatures leave a chance of reaching the threshold."""
    needed = least_matches(settings)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = _survivors(_sketches(batch.column(2), settings), _sketches(batch.column(3), settings), needed)
            yield batch.select([0, 1]).take(pa.array(alive))

    sketches = prints.select("fingerprint", "sketch")
    both = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
            .select("a", "b", "sketch_a", "sketch_b"))
    return both.mapInArrow(run, "a binary, b binary")


def _marks(wanted: DataFrame, bits: int = 1 << 26) -> np.ndarray:
    """A bitmap of fixed size with a bit set for the hash of every id in ``wanted``.

    It lets tasks pick these documents, and few others, without shuffling any
    text.  The more ids there are, the more other documents share a bit.
    """
    words = (wanted.select(_slot(bits).alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("word")).toArrow())
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[words["at"].to_numpy()] = words["word"].to_numpy()
    return bitmap


def _full_sets(needed: DataFrame, docs: DataFrame, prints: DataFrame, settings: Settings) -> DataFrame:
    """(fingerprint, shingles) of the needed fingerprints, from one document of each."""
    marks = _marks(prints.join(needed, "fingerprint", "left_semi").select("id"))
    sets = (_shingled(docs, settings, marks).join(needed, "fingerprint", "left_semi")
            .groupBy("fingerprint").agg(F.first("shingles").alias("shingles")))
    return deal_evenly(sets)


def _confirmed(pairs: DataFrame, docs: DataFrame, prints: DataFrame, settings: Settings) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("fingerprint")).distinct()
    sets = _full_sets(needed, docs, prints, settings)
    both = (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"),
                    F.size(F.array_intersect("set_a", "set_b")).alias("common")))
    return both.where(100 * F.col("common")
                      >= settings.percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _meetings(members: DataFrame, roots: DataFrame, settings: Settings) -> DataFrame:
    """(place, fingerprint, root, asks) for members of large buckets that hold several groups.

    Those outside a bucket's main group ask: at the place of the main group,
    where its members answer, and at that of the bucket, where they answer
    each other.  A main group's members come once, however many buckets they share.
    """
    rooted = (members.where(F.col("size") > settings.pair_up_to)
              .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.xxhash64(F.coalesce("root", "fingerprint"))))
    groups = rooted.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("count"))
    mixed = (groups.groupBy("bucket").agg(F.max(F.struct("count", "root")).alias("main"), F.sum("count").alias("all"))
             .where("main.count < all").select("bucket", F.col("main.root").alias("main")))

    def at(place: str, asks: bool) -> Column:
        return F.struct(F.col(place).alias("place"), F.lit(asks).alias("asks"))

    places = F.when(F.col("root") == F.col("main"), F.array(at("main", False))).otherwise(
        F.array(at("main", True), at("bucket", True), at("bucket", False)))
    return (rooted.join(deal_evenly(mixed), "bucket").select("fingerprint", "root", F.explode(places).alias("at"))
            .select("at.place", "fingerprint", "root", "at.asks").distinct())


def _joining_links(meetings: DataFrame, docs: DataFrame, prints: DataFrame, settings: Settings) -> DataFrame:
    """Links (a, b) between groups that meet, enough of them to join all groups that are linked."""
    needed = least_matches(settings)
    sizes = meetings.join(prints.select("fingerprint", "n_shingles"), "fingerprint").groupBy("place")

    def blocks_of(asks: bool) -> Column:
        side = F.col("asks") == asks
        return F.ceil(F.greatest(F.count_if(side) / settings.block,
                                 F.sum(F.when(side, F.col("n_shingles"))) / settings.block_shingles))

    blocks = sizes.agg(blocks_of(True).alias("askers"), blocks_of(False).alias("answerers"))
    sets = (_full_sets(meetings.select("fingerprint").distinct(), docs, prints, settings)
            .join(prints.select("fingerprint", "sketch"), "fingerprint"))
    met = meetings.join(deal_evenly(blocks), "place").join(sets, "fingerprint")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("fingerprint"), own)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        columns = ["place", "askers", "answerers", "fingerprint", "root", "sketch", "shingles"]
        # New names keep the two sides apart, which come from the same rows.
        return rows.select(columns).toDF(*columns).groupBy("place", "askers", "answerers")

    def unpack(side: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray, list[np.ndarray]]:
        return (side["fingerprint"].to_pylist(), side["root"].to_numpy().copy(), _sketches(side["sketch"], settings),
                [row.values.to_numpy() for row in side["shingles"]])

    def compare(asking: pa.Table, answering: pa.Table) -> pa.Table:
        links = []
        if len(asking) and len(answering):
            names, roots, sketches, sets = unpack(asking)
            other_names, other_roots, other_sketches, other_sets = unpack(answering)
            for i, own in enumerate(sets):
                others = np.flatnonzero(other_roots != roots[i])
                alive = _survivors(np.broadcast_to(sketches[i], (len(others), sketches.shape[1])),
                                   other_sketches[others], needed)
                for k in others[alive]:
                    root = other_roots[k]
                    if root == roots[i]:
                        continue
                    common = len(np.intersect1d(own, other_sets[k], assume_unique=True))
                    if 100 * common >= settings.percent * (len(own) + len(other_sets[k]) - common):
                        links.append((names[i], other_names[k]))
                        # From here on both groups are one.
                        other_roots[other_roots == root] = roots[i]
                        roots[roots == root] = roots[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()),
                         "b": pa.array([b for _, b in links], pa.binary())})

    return (dealt(met.where("asks"), "askers", "answerers").cogroup(dealt(met.where("not asks"), "answerers", "askers"))
            .applyInArrow(compare, "a binary, b binary"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          settings: Settings = Settings()) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Words are runs between ASCII white space with A-Z folded to a-z; a text
    with fewer words than a shingle is one shingle of all of them.  Documents
    belong together when links of the required similarity connect them;
    ``component_id`` is the smallest id among them.  NULL, empty and blank
    texts have no shingles and stand alone.  Repeated rows fall into one
    group; a NULL id never names a group that has another id.  Columns other
    than the two named are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shingled = _shingled(docs, settings).checkpoint()
    prints = (shingled.groupBy("fingerprint")
              .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                   F.first("sketch").alias("sketch"), F.first("bands").alias("bands")).checkpoint())
    members = _bucket_members(prints).checkpoint()
    pairs = _plausible(_candidates(members, settings), prints, settings).checkpoint()
    roots = connected_components(_confirmed(pairs, docs, prints, settings))
    meetings = _meetings(members, roots, settings).checkpoint()
    if not meetings.isEmpty():
        more = _joining_links(meetings, docs, prints, settings)
        roots = connected_components(roots.toDF("a", "b").union(more))
    grouped = (prints.select("fingerprint", "id")
               .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    named = grouped.join(deal_evenly(smallest), "root").select("fingerprint", "component_id")
    return (shingled.select("id", "n_shingles", "fingerprint")
            .join(deal_evenly(named), "fingerprint").select("id", "n_shingles", "component_id"))
