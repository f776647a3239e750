"""Language identification with a byte-level convolutional network.

The network embeds the bytes of a fixed-length window, applies filters of
several widths, keeps each filter's maximum over the window and turns the
maxima into language probabilities.  It is trained with numpy on a bounded
sample of labelled documents and applied to every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import with_id
from plateflow.llm.hashing import small_batches, text_bytes
from plateflow.llm.sampling import sample_per_label

_LETTER = re.compile(r"[^\W\d_]")
UNDETERMINED = "und"


@dataclass(frozen=True)
class NetworkSettings:
    """``per_language`` documents of each language are sampled for training, and up to
    ``excerpt`` characters of each are read from a place chosen by its id."""

    window: int = 192
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters: int = 12
    epochs: int = 6
    per_language: int = 400
    excerpt: int = 2000


class ByteNetwork:
    """Convolutional classifier of fixed-length byte windows; byte 0 is padding."""

    def __init__(self, languages: list[str], settings: NetworkSettings):
        rng = np.random.default_rng(1)
        self.languages, self.settings = languages, settings
        widest, total = max(settings.widths), len(settings.widths) * settings.filters
        # A filter of width w uses the first w of the widest filter's places.
        self.mask = np.repeat([[p < w for w in np.repeat(settings.widths, settings.filters)]
                               for p in range(widest)], settings.embedding, axis=0).astype(np.float32)
        self.weights = [rng.normal(0, 0.3, (256, settings.embedding)).astype(np.float32),
                        rng.normal(0, 0.2, self.mask.shape).astype(np.float32) * self.mask,
                        np.zeros(total, np.float32),
                        rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                        np.zeros(len(languages), np.float32)]

    def _places(self, windows: np.ndarray) -> np.ndarray:
        """For every place of every window, the embedded bytes that the filters see."""
        widest, size = max(self.settings.widths), self.settings.embedding
        padded = np.pad(windows, ((0, 0), (0, widest - 1)))
        embedded = self.weights[0][padded]
        out = np.empty((*windows.shape, widest * size), np.float32)
        for k in range(widest):
            out[:, :, k * size:(k + 1) * size] = embedded[:, k:k + windows.shape[1]]
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        _, kernel, bias, output, prior = self.weights
        found = []
        for at in range(0, len(windows), 64):
            seen = self._places(windows[at:at + 64])
            response = seen.reshape(-1, seen.shape[2]) @ kernel
            found.append(response.reshape(*seen.shape[:2], -1).max(axis=1))
        peaks = np.maximum(np.concatenate(found) + bias, 0)
        logits = peaks @ output + prior
        scores = np.exp(logits - logits.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray) -> None:
        """Adam on the cross-entropy of labelled windows."""
        rng = np.random.default_rng(2)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        step, size, widest = 0, self.settings.embedding, max(self.settings.widths)
        for _ in range(self.settings.epochs):
            for batch in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // 64)):
                bytes_, truth = windows[batch], np.eye(len(self.languages), dtype=np.float32)[labels[batch]]
                _, kernel, bias, output, _ = self.weights
                seen = self._places(bytes_)
                response = (seen.reshape(-1, seen.shape[2]) @ kernel).reshape(*seen.shape[:2], -1)
                top = response.argmax(axis=1)
                peaks = np.take_along_axis(response, top[:, None], axis=1)[:, 0] + bias
                active = np.maximum(peaks, 0)
                logits = active @ output + self.weights[4]
                scores = np.exp(logits - logits.max(axis=1, keepdims=True))
                error = (scores / scores.sum(axis=1, keepdims=True) - truth) / len(batch)
                back = (error @ output.T) * (peaks > 0)
                at_top = np.take_along_axis(seen, top[:, :, None], axis=1)
                to_kernel = np.einsum("bfe,bf->ef", at_top, back) * self.mask
                to_places = (back[:, :, None] * kernel.T).reshape(-1, widest, size)
                spots = top.ravel()[:, None] + np.arange(widest)
                row = np.repeat(np.arange(len(batch)), top.shape[1])[:, None]
                padded = np.pad(bytes_, ((0, 0), (0, widest - 1)))
                to_embedding = np.zeros_like(self.weights[0])
                np.add.at(to_embedding, padded[row, spots], to_places)
                step += 1
                for weight, gradient, (mean, square) in zip(self.weights, (
                        to_embedding, to_kernel, back.sum(axis=0), active.T @ error, error.sum(axis=0)), moments):
                    mean += 0.1 * (gradient - mean)
                    square += 0.001 * (gradient ** 2 - square)
                    weight -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)


def windows_of(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into windows of ``size`` bytes, the last one padded with 0, and each text's first window."""
    counts = -(-np.diff(bounds) // size)
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros((int(first[-1]), size), np.uint8)
    flat = windows.reshape(-1)
    for begin, end, at in zip(bounds[:-1], bounds[1:], first[:-1] * size):
        flat[at:at + end - begin] = data[begin:end]
    return windows, first


def foreign_texts(texts: list[str]) -> list[str]:
    """The texts with other letters for theirs, as examples of languages that nobody labelled.

    Every text exchanges its 26 letters by a rule of its own, in turn for other Latin
    ones and for 26 neighbouring characters elsewhere in Unicode; all else stays.
    """
    rng = np.random.default_rng(3)
    found = []
    for number, text in enumerate(texts):
        first = ord("a") if number % 2 else int(rng.integers(0x0250, 0xD000))
        other = [chr(first + k) for k in rng.permutation(26)]
        found.append(text.translate({ord(old): new for letter, own in zip(ascii_lowercase, other)
                                     for old, new in ((letter, own), (letter.upper(), own.upper()))}))
    return found


def train_network(labelled: DataFrame, settings: NetworkSettings = NetworkSettings(),
                  reject_foreign: bool = False) -> ByteNetwork:
    """A network fitted to ``labelled`` (id, text, lang); rows without text or language are skipped.

    With ``reject_foreign`` it also learns to answer ``und`` for texts in none of these languages.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_per_label(usable, "lang", "id", settings.per_language)
    room = F.greatest(F.length("text") - settings.excerpt, F.lit(0)) + 1
    excerpts = sample.select("lang", F.substring(
        F.col("text"), (F.pmod(F.xxhash64("id"), room) + 1).cast("int"), F.lit(settings.excerpt)).alias("text"))
    found = excerpts.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")]).combine_chunks()
    texts, known = found["text"].to_pylist(), found["lang"].to_pylist()
    languages = sorted(set(known))
    if reject_foreign and languages:
        texts, known = texts + foreign_texts(texts), known + [UNDETERMINED] * len(texts)
        languages.append(UNDETERMINED)
    network = ByteNetwork(languages, settings)
    if len(languages) > 1:
        windows, first = windows_of(*text_bytes(pa.array(texts, pa.string())), settings.window)
        labels = np.repeat([languages.index(lang) for lang in known], np.diff(first))
        network.train(windows, labels)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every document; the score is the language's probability.

    The log probabilities of all windows of a text are averaged.  NULL texts
    and texts without a letter are ``und`` with score 0, as is every text when
    the network knows no language.  Repeated rows give repeated results.  The
    text may be a field of the id (``row`` and ``row.text``), which then
    reaches the Python workers once.
    """
    field = text_col.removeprefix(f"{id_col}.") if text_col.startswith(f"{id_col}.") else None
    rows = docs.select(F.col(id_col).alias("id"), *([] if field else [F.col(text_col).alias("text")]))

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        row = batch.column(0)
        return pa.RecordBatch.from_arrays([row, pc.struct_field(row, field)], ["id", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(map(with_text, batches) if field else batches, size=1 << 21):
            windows, first = windows_of(*text_bytes(batch.column(1)), network.settings.window)
            known = len(network.languages) > 0 and len(windows) > 0
            logs = np.log(network.probabilities(windows) + 1e-9) if known else None
            languages, scores = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                if logs is None or not text or not _LETTER.search(text):
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                mean = logs[first[i]:first[i + 1]].mean(axis=0)
                shares = np.exp(mean - mean.max())
                best = int(mean.argmax())
                languages.append(network.languages[best])
                scores.append(float(shares[best] / shares.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["id", "lang_pred", "score"])

    return rows.mapInArrow(run, with_id(rows, "lang_pred string, score double"))
