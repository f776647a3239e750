"""Toxicity scores from compression distances.

Two zstandard dictionaries are built from labelled text, one of wording
typical of toxic documents and one of ordinary wording.  Every word of a text
is set into a fixed frame and compressed with both; a word that compresses
better with the toxic dictionary is close to toxic wording.  Thresholds on
the largest such gain in a text are calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import with_id
from plateflow.llm.sampling import sample_per_label

_WORD = re.compile(r"\w+")
_FRAME = "= the word "


@dataclass(frozen=True)
class ToxicitySettings:
    """``per_label`` documents with and without the label are sampled for training, of up to
    ``longest`` characters each.  ``contexts``: different neighbours that a word needs to count as
    wording rather than as part of one copied text.  ``times``: how much more frequent wording must
    be in one class to enter its dictionary.  ``entries``: size of the ordinary dictionary."""

    per_label: int = 2500
    longest: int = 20000
    contexts: int = 6
    times: float = 8.0
    entries: int = 400
    level: int = 15


class WordGains:
    """Bytes that a word saves with the toxic dictionary over the ordinary one."""

    def __init__(self, toxic: list[str], ordinary: list[str], level: int):
        self.toxic, self.ordinary, self.level = toxic, ordinary, level
        self._known: dict[str, int] = {}
        self._compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_compressors": None}

    def _compressor(self, wording: list[str]):
        import zstandard

        content = "".join(f"{_FRAME}{word} " for word in wording).encode()
        return zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters.from_level(
                self.level, write_content_size=0, write_dict_id=0))

    def largest(self, text: str | None) -> int:
        """The largest gain of any word of the text; 0 without words or wording."""
        if not self.toxic or not text:
            return 0
        if self._compressors is None:
            self._compressors = self._compressor(self.toxic), self._compressor(self.ordinary)
        if len(self._known) > 500_000:
            self._known.clear()
        toxic, ordinary = self._compressors
        largest = 0
        for word in set(_WORD.findall(text.lower())):
            gain = self._known.get(word)
            if gain is None:
                framed = f"{_FRAME}{word} ".encode()
                gain = len(ordinary.compress(framed)) - len(toxic.compress(framed))
                self._known[word] = gain
            largest = max(largest, gain)
        return largest


def _wording(texts: list[str]) -> Counter:
    """In how many different contexts each word occurs."""
    contexts = set()
    for text in texts:
        words = ["", *_WORD.findall(text.lower()), ""]
        contexts.update(zip(words, words[1:], words[2:]))
    return Counter(word for _, word, _ in contexts)


def train_toxicity(docs: DataFrame, labels: DataFrame,
                   settings: ToxicitySettings = ToxicitySettings()) -> tuple[WordGains, list[float]]:
    """Dictionaries and calibrated scores from ``docs`` (id, text) and ``labels`` (id, toxic).

    The sampled labels, about two times ``per_label`` rows, are sent to the
    documents, so no text is shuffled.

    The scores are the share of toxic documents for each largest gain from 0
    up, smoothed and never falling.  Without labels of both kinds every score is 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull()).select("id", "toxic")
    total = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    sample = sample_per_label(usable, "toxic", "id", settings.per_label)
    found = (docs.select("id", "text").where(F.length("text") <= settings.longest).join(F.broadcast(sample), "id")
             .select("id", "toxic", "text").toArrow().to_pylist())
    found.sort(key=lambda row: (row["id"], row["text"]))
    texts = {label: [row["text"] for row in found if row["toxic"] == label] for label in (0, 1)}
    if not texts[0] or not texts[1]:
        return WordGains([], [], settings.level), [0.0]
    # The first half of each class fills the dictionaries, the second half calibrates.
    seen = {label: _wording(part[::2] + part[1::4]) for label, part in texts.items()}
    size = {label: max(1, sum(counts.values())) for label, counts in seen.items()}
    toxic = sorted(word for word, count in seen[1].items() if len(word) >= 3 and count >= settings.contexts
                   and count / size[1] > settings.times * (seen[0][word] + 1) / size[0])
    ordinary = [word for word, _ in sorted(seen[0].items(), key=lambda item: (-item[1], item[0]))
                if len(word) >= 3 and word not in set(toxic)][:settings.entries]
    gains = WordGains(toxic, ordinary, settings.level)
    held = {label: Counter(max(0, gains.largest(text)) for text in part[3::4]) for label, part in texts.items()}
    weight = {label: total[label] / max(1, sum(held[label].values())) for label in (0, 1)}
    counts = [(held[1][gain] * weight[1], held[0][gain] * weight[0])
              for gain in range(max([0, *held[0], *held[1]]) + 1)]
    return gains, rising_shares(counts, prior=total[1] / (total[0] + total[1]))


def rising_shares(counts: list[tuple[float, float]], prior: float) -> list[float]:
    """The share of the first count at each place, pooling neighbours until it never falls.

    One more observation at each place, split by the prior share, steadies places with few.
    """
    pools: list[tuple[float, float, int]] = []
    for yes, no in counts:
        pool = (yes + prior, yes + no + 1.0, 1)
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            last = pools.pop()
            pool = (last[0] + pool[0], last[1] + pool[1], last[2] + pool[2])
        pools.append(pool)
    return [yes / both for yes, both, places in pools for _ in range(places)]


def score_toxicity(docs: DataFrame, gains: WordGains, scores: list[float], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, score) for every document, from its whole text; the score lies between 0 and 1.

    NULL, empty and wordless texts get the score of texts without any toxic
    wording.  Repeated rows give repeated results; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores[min(max(0, gains.largest(text.as_py())), len(scores) - 1)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["id", "score"])

    return rows.mapInArrow(run, with_id(rows, "score double"))
