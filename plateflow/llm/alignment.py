"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, the text can be cut for both.  The cuts are found by divide and
conquer: a shared end near the middle splits the text, both halves are split
the same way, and a stretch without a shared end is one group of tokens that
only fit together as a whole.

Tokens that overlap are linked.  How many documents hold a linked pair of ids
tells how usual the pair is, for instance to carry embeddings over from one
vocabulary to the other.  Documents are aligned in blocks; a block sends each
of its pairs once to be counted and once to learn its count, however many of
its documents hold the pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import deal_evenly, with_id
from plateflow.llm.hashing import small_batches
from plateflow.llm.tokenizing import byte_pair_encoder, read_ranks


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray,
                bounds_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both token sequences can be cut, as the numbers of tokens before each cut.

    ``ends_a`` and ``ends_b`` are the byte offsets at which tokens end, over
    all texts; ``bounds_a`` and ``bounds_b`` the places of each text's first
    token and, last, the number of tokens.  All texts are split at once, level
    by level.
    """
    low_a, high_a, low_b, high_b = bounds_a[:-1], bounds_a[1:], bounds_b[:-1], bounds_b[1:]
    cuts = [(high_a[high_a > low_a], high_b[high_a > low_a])]
    while True:
        split = np.flatnonzero((high_a - low_a > 1) & (high_b - low_b > 1))
        if len(split) == 0:
            return tuple(np.sort(np.concatenate(side)) for side in zip(*cuts))
        low_a, high_a, low_b, high_b = low_a[split], high_a[split], low_b[split], high_b[split]
        middle = (low_a + high_a) // 2
        at_a, at_b = np.zeros_like(low_a), np.zeros_like(low_a)
        searched, step = np.arange(len(middle)), 0
        while len(searched):
            # Ends at growing distance from the middle, in turn after and before it.
            distance = (step + 1) // 2
            place = middle[searched] + (distance if step % 2 else -distance)
            inside = (place > low_a[searched]) & (place < high_a[searched])
            tried, place = searched[inside], place[inside]
            match = np.searchsorted(ends_b, ends_a[place - 1])
            shared = ends_b[match] == ends_a[place - 1]
            at_a[tried[shared]], at_b[tried[shared]] = place[shared], match[shared] + 1
            searched = searched[(at_a[searched] == 0) & (distance <= high_a[searched] - middle[searched])]
            step += 1
        found = at_a > 0
        at_a, at_b = at_a[found], at_b[found]
        cuts.append((at_a, at_b))
        low_a, high_a = np.concatenate([low_a[found], at_a]), np.concatenate([at_a, high_a[found]])
        low_b, high_b = np.concatenate([low_b[found], at_b]), np.concatenate([at_b, high_b[found]])


def _piece_bytes(pieces: "SentencePieceProcessor") -> list[bytes]:
    """The bytes that each piece of a sentence-piece vocabulary stands for."""
    names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
    return [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("\u2581", " ").encode()
            for i, name in enumerate(names)]


def _numerals(size: int, *ends: bytes) -> list[np.ndarray]:
    """All ids below ``size`` as text, once with each of the given endings."""
    return [np.array([b"%d%s" % (i, end) for i in range(size)], object) for end in ends]


def _written_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
                    numerals: tuple[list[np.ndarray], list[np.ndarray]]) -> np.ndarray:
    """``a1,a2|b1;a3|b2,b3;``: every token in the order of its group, followed by its separator."""
    parts = np.empty(len(a) + len(b), object)
    for tokens, own, other, (inner, last) in ((a, cuts_a, np.append(0, cuts_b), numerals[0]),
                                              (b, cuts_b, np.append(cuts_a, 0), numerals[1])):
        place = np.arange(len(tokens))
        place += other[np.searchsorted(own, place, "right")]
        parts[place] = inner[tokens]
        parts[place[own - 1]] = last[tokens[own - 1]]
    return parts


def align_tokens(docs: DataFrame, ranks_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                 condense: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """The aligned token groups of every document, and how usual its linked ids are.

    Tokenizer A is given by a rank file, B by a sentence-piece model, which puts
    a space before a text; so does this for A.  Returns per document ``id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    overlap), ``n_best`` (links whose pair of ids is in as many documents as any
    pair with that A id), ``count_sum`` (those numbers of documents, summed over
    the links) and ``groups``, written as ``a1,a2|b1;a3|b2,b3`` with the ids of A
    and B.  ``condense`` may shorten the written groups, which are longer than
    the text, before they are stored.

    Special tokens in a text are plain text.  NULL and empty texts, and texts
    that a tokenizer changes, have no tokens and no groups.  Repeated rows are
    documents of their own; other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from sentencepiece import SentencePieceProcessor

        ranks = read_ranks(ranks_path)
        encode = byte_pair_encoder(ranks)
        bytes_a = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        pieces = SentencePieceProcessor(model_file=pieces_path)
        bytes_b = _piece_bytes(pieces)
        sizes_a, sizes_b = np.array([*map(len, bytes_a)]), np.array([*map(len, bytes_b)])
        numerals = _numerals(len(bytes_a), b",", b"|"), _numerals(len(bytes_b), b",", b";")
        block = TaskContext.get().partitionId() << 32
        none = np.zeros(0, np.int64)
        for batch in small_batches(batches, size=1 << 20):
            tokens_a, tokens_b = [], []
            for text in batch.column(1).to_pylist():
                a = b = none
                if text:
                    spaced = b" " + text.encode()
                    a, b = encode(" " + text).astype(np.int64), np.array(pieces.encode(text), np.int64)
                    if (b"".join([bytes_a[i] for i in a.tolist()]) != spaced
                            or b"".join([bytes_b[i] for i in b.tolist()]) != spaced):
                        a = b = none
                tokens_a.append(a)
                tokens_b.append(b)
            bounds_a, bounds_b = (np.cumsum([0, *map(len, tokens)]) for tokens in (tokens_a, tokens_b))
            a, b = np.concatenate(tokens_a), np.concatenate(tokens_b)
            ends_a, ends_b = np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b])
            cuts_a, cuts_b = shared_cuts(ends_a, ends_b, bounds_a, bounds_b)
            parts = _written_groups(a, b, cuts_a, cuts_b, numerals)
            groups = [condense(b"".join(parts[i:k].tolist())[:-1]) if k > i else ""
                      for i, k in zip((bounds_a + bounds_b)[:-1], (bounds_a + bounds_b)[1:])]
            # Both tokenizers' ends cut the bytes into stretches, one for each pair of tokens that overlap.
            stretches = np.union1d(ends_a, ends_b)
            link_a, link_b = np.searchsorted(ends_a, stretches), np.searchsorted(ends_b, stretches)
            document = np.searchsorted(bounds_a, link_a, "right") - 1
            pairs, kind = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
            held, times = np.unique(document * max(1, len(pairs)) + kind, return_counts=True)
            document, kind = np.divmod(held, max(1, len(pairs)))
            count = len(batch)
            numbers = [np.diff(bounds_a), np.diff(bounds_b), np.diff(np.searchsorted(cuts_a, bounds_a, "right")),
                       np.bincount(document, times, count).astype(np.int64), np.bincount(document, minlength=count)]
            rows = pa.StructArray.from_arrays([batch.column(0), *map(pa.array, numbers), pa.array(groups, pa.string())],
                                              [*kept, "kinds", "groups"])
            lists = [(rows, count), (pa.array(pairs), len(pairs)), (pa.array(np.bincount(kind, minlength=len(pairs))), len(pairs))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.ListArray.from_arrays([0, size], values) for values, size in lists),
                 pa.array([kind.astype(np.int32).tobytes()]), pa.array([times.astype(np.int32).tobytes()])],
                ["block", "rows", "pairs", "documents", "kinds", "times"])
            block += 1

    kept = ["id", "n_a", "n_b", "n_groups", "n_links"]
    blocks = docs.mapInArrow(align, f"""
        block long, rows array<struct<id: {docs.schema["id"].dataType.simpleString()}, n_a: long, n_b: long,
        n_groups: long, n_links: long, kinds: long, groups: string>>,
        pairs array<long>, documents array<long>, kinds binary, times binary""").checkpoint()

    counts = (blocks.select(F.explode(F.arrays_zip("pairs", "documents")).alias("held"))
              .groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.documents").alias("count"))
              .withColumn("a", F.shiftright("pair", 32)))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    rated = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("usual"))
    answers = (blocks.select("block", F.explode("pairs").alias("pair")).join(deal_evenly(rated), "pair")
               .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "count", "usual"))).alias("rated")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                rows = batch["rows"][k].values
                document = np.repeat(np.arange(len(rows)), rows.field("kinds").to_numpy())
                sums = np.zeros((2, len(rows)), np.int64)
                if len(document):
                    rated = batch["rated"][k].values
                    kind = np.frombuffer(batch["kinds"][k].as_py(), np.int32)
                    times = np.frombuffer(batch["times"][k].as_py(), np.int32).astype(np.int64)
                    np.add.at(sums[0], document, times * rated.field("usual").to_numpy(zero_copy_only=False)[kind])
                    np.add.at(sums[1], document, times * rated.field("count").to_numpy()[kind])
                yield pa.RecordBatch.from_arrays([*map(rows.field, kept), *map(pa.array, sums), rows.field("groups")],
                                                 [*kept, "n_best", "count_sum", "groups"])

    return blocks.join(answers, "block", "left").select("rows", "kinds", "times", "rated").mapInArrow(
        look_up, with_id(docs, "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"))
