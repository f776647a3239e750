"""Packing documents into training sequences along a space-filling curve.

Hashed word vectors of the documents are projected to a few dimensions and
numbered along a Hilbert curve, which keeps similar documents close.  Each
range of the curve is tokenized and cut into sequences in that order, so a
sequence holds documents on similar subjects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import with_id
from plateflow.llm.hashing import WordHasher, small_batches
from plateflow.llm.tokenizing import byte_pair_encoder, read_ranks

END_OF_TEXT = "<|endoftext|>"
_DIMENSIONS, _BITS = 4, 12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of integer points (one row each, ``bits`` per axis)."""
    axes = points.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for axis in range(len(axes)):
            high = (axes[axis] & bit) != 0
            swap = np.where(high, 0, (axes[0] ^ axes[axis]) & low)
            axes[0] ^= np.where(high, low, swap)
            axes[axis] ^= swap
        bit >>= 1
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn = np.zeros_like(axes[0])
    bit = top
    while bit > 1:
        turn ^= np.where(axes[-1] & bit, bit - 1, 0)
        bit >>= 1
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for shift in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> shift) & 1)
    return keys


def _add_curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    directions = np.random.default_rng(3).standard_normal((4096, _DIMENSIONS)).astype(np.float32)
    for batch in small_batches(batches):
        words, at = hasher(batch.column(1))
        sums = np.zeros((len(words) + 1, _DIMENSIONS))
        np.cumsum(directions[(words & np.uint64(4095)).astype(np.int64)], axis=0, out=sums[1:])
        vectors = sums[at[1:]] - sums[at[:-1]]
        length = np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))
        unit = vectors / np.where(length == 0, 1, length)
        cells = np.clip((unit + 1) / 2 * (1 << _BITS), 0, (1 << _BITS) - 1)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(hilbert_keys(cells, _BITS))], ["id", "text", "curve"])


def _power_parts(length: int) -> list[int]:
    """Powers of two that add up to ``length``, largest first."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def cut_sequences(sizes: np.ndarray, limit: int, last: bool) -> tuple[np.ndarray, ...]:
    """Cut documents of the given token counts, laid end to end, into sequences.

    Full sequences hold ``limit`` tokens.  The rest is cut only when no more
    documents follow, into sequences whose lengths are powers of two, which
    need no padding.  Returns the bounds of the sequences, and for each piece
    its first token, its document and its sequence.
    """
    total = int(sizes.sum())
    cuts = np.arange(0, total + 1, limit)
    if last:
        cuts = np.concatenate([cuts, cuts[-1] + np.cumsum(_power_parts(total - int(cuts[-1])), dtype=np.int64)])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    firsts = np.union1d(begins, cuts)
    firsts = firsts[firsts < cuts[-1]]
    return (cuts, firsts, np.searchsorted(begins, firsts, "right") - 1,
            np.searchsorted(cuts, firsts, "right") - 1)


@lru_cache(maxsize=1)
def _encoder(ranks_path: str) -> Callable[[str], np.ndarray]:
    """The encoder of a rank file, which a Python worker builds once for all its tasks."""
    ranks = read_ranks(ranks_path)
    return byte_pair_encoder(ranks, {END_OF_TEXT: len(ranks)})


def pack_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   limit: int = 1024, separator: int = 0) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``limit`` tokens.

    ``ranks_path`` names the tokenizer's rank file (base64 token and id per
    line).  Every document is its tokens followed by ``separator``; NULL and
    empty texts are the separator alone.  A piece has its document's id,
    ``start`` and ``doc_tokens``, its tokens ``ids`` as little-endian unsigned
    32-bit integers, and its ``sequence_id`` and ``offset`` there.  Every token
    lies in exactly one piece and no sequence needs padding.  Repeated rows
    are packed separately; other columns are not read.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = _encoder(ranks_path)
        end = np.array([separator], np.uint32)
        sequence = TaskContext.get().partitionId() << 40
        # Open pieces: id, tokens of the document before it, its tokens, tokens of the document.
        ids, starts, tokens, totals = [], [], [], []

        def place(last: bool) -> pa.RecordBatch:
            nonlocal sequence, ids, starts, tokens, totals
            sizes = np.array([len(t) for t in tokens], np.int64)
            flat = np.concatenate(tokens) if tokens else end[:0]
            cuts, firsts, doc, place_in = cut_sequences(sizes, limit, last)
            begins = np.concatenate([[0], np.cumsum(sizes)])
            ends = np.append(firsts[1:], cuts[-1])
            out = pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d in doc], id_type),
                pa.array(np.array(starts, np.int64)[doc] + firsts - begins[doc]) if len(doc)
                else pa.array([], pa.int64()),
                pa.array([flat[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
                pa.array(np.array(totals, np.int64)[doc]) if len(doc) else pa.array([], pa.int64()),
                pa.array(sequence + place_in), pa.array(firsts - cuts[place_in])],
                ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1
            keep = int(np.searchsorted(begins, cuts[-1], "right")) - 1
            used = int(cuts[-1] - begins[keep]) if keep < len(tokens) else 0
            ids, totals = ids[keep:], totals[keep:]
            starts, tokens = starts[keep:], tokens[keep:]
            if tokens and used:
                starts[0], tokens[0] = starts[0] + used, tokens[0][used:]
            return out

        id_type = None
        for batch in small_batches(batches):
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = encode(text or "")
                ids.append(doc)
                starts.append(0)
                tokens.append(np.concatenate([found, end]))
                totals.append(len(found) + 1)
            yield place(last=False)
        if id_type is not None:
            yield place(last=True)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    along = (rows.mapInArrow(_add_curve_keys, with_id(rows, "text string, curve long"))
             .repartitionByRange("curve", "id").sortWithinPartitions("curve", "id", "text"))
    return along.select("id", "text").mapInArrow(
        pack, with_id(rows, "start long, ids binary, doc_tokens long, sequence_id long, offset long"))
