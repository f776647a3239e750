"""Hashing the words of many texts at once with numpy, inside Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed per step; bounds the working memory whatever the length of a text.
_PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; NULL is empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[bounds[0]:bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def small_batches(batches: Iterator[pa.RecordBatch], text: int = 1,
                  size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or of one longer text.

    Numpy works on whole columns, with many bytes of scratch space per byte of
    text, so the batches bound a task's memory.
    """
    for batch in batches:
        _, bounds = text_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class WordHasher:
    """64-bit hashes of the words (runs between ASCII white space) of a column of texts.

    A word's hash is a polynomial of its bytes, so texts are read in pieces
    and a word that crosses a piece boundary is completed in the next one.
    ``fold_case`` treats A-Z as a-z.
    """

    def __init__(self, fold_case: bool = True):
        values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        self._in_word = np.ones(256, bool)
        self._in_word[[32, *range(9, 14)]] = False
        self._values = np.where(self._in_word, values, np.uint64(0))
        steps = np.full(_PIECE, _BASE, np.uint64)
        steps[0] = 1
        self._powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        self._inverse = np.cumprod(steps, dtype=np.uint64)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All word hashes in order, and the position of each text's first word."""
        data, bounds = text_bytes(column)
        sums, starts = [], []
        last_sum, last_start = None, 0
        for at in range(0, len(data), _PIECE):
            piece = data[at:at + _PIECE]
            word = self._in_word[piece]
            before = np.empty_like(word)
            before[1:] = word[:-1]
            before[0] = at > 0 and self._in_word[data[at - 1]]
            edges = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(piece))] - at
            before[edges] = False
            first = np.flatnonzero(word & ~before)
            terms = self._values[piece] * self._powers[:len(piece)]
            head = first[0] if len(first) else len(piece)
            if head and last_sum is not None and word[0]:
                rest = int(terms[:head].sum(dtype=np.uint64)) * pow(_BASE, at - last_start, 1 << 64)
                last_sum[-1] = np.uint64((int(last_sum[-1]) + rest) & _MASK)
            if len(first):
                last_sum = np.add.reduceat(terms, first) * self._inverse[first]
                last_start = at + int(first[-1])
                sums.append(last_sum)
                starts.append(first + at)
        hashes = mix(np.concatenate(sums)) if sums else np.zeros(0, np.uint64)
        places = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        return hashes, np.searchsorted(places, bounds)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct sorted hashes of a text's ``width``-word shingles.

    A shorter text is one shingle of all its words; no words give no shingle.
    """
    if len(words) == 0:
        return words
    size = min(width, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - size + 1 + k])
    return np.unique(total)
