"""Scoring documents by cross-entropy difference of two n-gram models.

A target model is counted over the documents marked as wanted, a background
model over all documents.  Both are interpolated bigram models with a count
of their own for every word and word pair, whatever the size of the corpus.  A
document's score is its mean loss per word under the target model minus that
under the background model: the lower, the closer it is to the wanted documents.

No task holds a whole model.  Texts are read in batches; each sends its
distinct n-grams, with their counts, to the parts of the key range that they
belong to.  A part adds up the counts of all batches and answers each with the
totals of the n-grams it asked for, from which the batch is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from plateflow.llm.columns import with_id
from plateflow.llm.hashing import WordHasher, mix, small_batches, text_bytes

# Bytes of text that are read as one batch, and that each part of the key range stands for.
_BATCH = 1 << 23
_PART = 1 << 24
# Up to so many ids of wanted documents are sent to all tasks; more are joined by a shuffle of the texts.
_FEW_IDS = 1 << 20


def _packed(values: np.ndarray) -> bytes:
    """The values compressed, equal bytes of all values together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(planes, asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _ngrams(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of all n-grams, and where among them each word and its pair with the word before stand.

    Keys of words are even, those of pairs odd.  A text's first word pairs with nothing.
    """
    before = np.zeros_like(hashes)
    before[1:] = hashes[:-1]
    before[at[:-1][at[:-1] < at[1:]]] = 0
    pairs = mix(before * np.uint64(0xD6E8FEB86659FD93) + hashes)
    keys, places = np.unique(np.concatenate([hashes & ~np.uint64(1), pairs | np.uint64(1)]), return_inverse=True)
    return keys, places[:len(hashes)], places[len(hashes):]


def _model_sizes(rows: DataFrame, marks: DataFrame) -> tuple[int, np.ndarray]:
    """The number of different words, and the number of words in the wanted and in all texts."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches, text=0, size=_BATCH):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.unique(hasher(batch.column(0))[0] & ~np.uint64(1)).view(np.int64))], ["word"])

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches, size=_BATCH):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(hasher(batch.column(1))[1]))], ["id", "length"])

    different = rows.select("text").mapInArrow(words, "word long").distinct().count()
    total = (rows.mapInArrow(lengths, with_id(rows, "length long")).join(marks, "id", "left")
             .agg(F.sum(F.when(F.col("wanted"), F.col("length"))), F.sum("length")).first())
    return different, np.array([total[0] or 0, total[1] or 0])


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             pair_share: float = 0.7) -> DataFrame:
    """(id, n_words, target_loss, background_loss, score) for every document, losses in nats per word.

    ``wanted`` holds the ids of the target documents.  A text without words
    scores 0.  Without wanted documents the target model is uniform.  Repeated
    rows count as often as they occur.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = wanted.select(F.col(id_col).alias("id")).distinct().withColumn("wanted", F.lit(True))
    if marks.limit(_FEW_IDS + 1).count() <= _FEW_IDS:
        marks = F.broadcast(marks)
    different, totals = _model_sizes(rows, marks)
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _PART)
    # A batch is one row with ids, texts and their bounds, and one row per part with keys and counts.
    ids = ArrayType(rows.schema["id"].dataType)
    message = StructType([StructField("ids", ids), *StructType.fromDDL(
        "part long, batch long, texts binary, bounds binary, keys binary, counts binary").fields])
    names = message.names

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        number = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, size=_BATCH):
            hashes, at = hasher(batch.column(1))
            data, bounds = text_bytes(batch.column(1))
            nothing = pa.nulls(1, pa.binary())
            own = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [own, pa.array([number % parts]), pa.array([number]), pa.array([_packed(data)], pa.binary()),
                 pa.array([_packed(bounds)], pa.binary()), nothing, nothing], names)
            keys, single, double = _ngrams(hashes, at)
            chosen = np.repeat(np.array(batch.column(2).to_pylist(), bool), np.diff(at))
            counts = np.stack([np.bincount(np.concatenate([single[part], double[part]]), minlength=len(keys))
                               for part in (chosen, slice(None))], axis=1).astype(np.uint32)
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            used, first = np.unique(part, return_index=True)
            ends = [*first[1:], len(keys)]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), own.type), pa.array(used), pa.array(np.full(len(used), number)),
                 pa.nulls(len(used), pa.binary()), pa.nulls(len(used), pa.binary()),
                 pa.array([_packed(keys[a:b]) for a, b in zip(first, ends)], pa.binary()),
                 pa.array([_packed(counts[a:b].ravel()) for a, b in zip(first, ends)], pa.binary())], names)
            number += 1

    def answer(table: pa.Table) -> pa.Table:
        asked = table.filter(pc.is_null(table["ids"]))
        texts = table.filter(pc.is_valid(table["ids"]))
        if not len(asked):
            return texts
        keys = [_unpacked(data, np.uint64) for data in asked["keys"].to_pylist()]
        counts = np.concatenate([_unpacked(data, np.uint32) for data in asked["counts"].to_pylist()]).reshape(-1, 2)
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        summed = np.stack([np.bincount(places, column) for column in counts.T], axis=1).astype(np.int64)
        ends = np.cumsum([len(own) for own in keys])
        answers = [_packed(summed[own].ravel()) for own in np.split(places, ends[:-1])]
        asked = asked.set_column(names.index("keys"), "keys", pa.nulls(len(asked), table["keys"].type))
        asked = asked.set_column(names.index("counts"), "counts", pa.array(answers, table["counts"].type))
        return pa.concat_tables([texts, asked])

    def score(table: pa.Table) -> pa.Table:
        texts = table.filter(pc.is_valid(table["ids"]))
        answers = table.filter(pc.is_null(table["ids"])).sort_by("part")["counts"].to_pylist()
        counts = np.concatenate([np.zeros(0, np.int64), *(_unpacked(data, np.int64) for data in answers)]).reshape(-1, 2)
        data, bounds = (_unpacked(texts[name][0].as_py(), kind) for name, kind in
                        (("texts", np.uint8), ("bounds", np.int64)))
        hashes, at = WordHasher()(pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)))
        _, single, double = _ngrams(hashes, at)
        length = np.diff(at)
        previous = np.zeros_like(single)
        previous[1:] = single[:-1]
        follows = np.ones(len(single), bool)
        follows[at[:-1][length > 0]] = False
        losses = []
        for model in range(2):
            alone = (counts[single, model] + 1) / (totals[model] + different)
            context = np.where(follows, counts[previous, model], 0)
            paired = np.minimum(counts[double, model] / np.maximum(context, 1), 1)
            share = np.where(context > 0, pair_share, 0)
            sums = np.zeros(len(single) + 1)
            np.cumsum(-np.log(share * paired + (1 - share) * alone), out=sums[1:])
            losses.append((sums[at[1:]] - sums[at[:-1]]) / np.maximum(length, 1))
        return pa.table([pc.list_flatten(texts["ids"]), pa.array(length), *map(pa.array, losses),
                         pa.array(losses[0] - losses[1])],
                        ["id", "n_words", "target_loss", "background_loss", "score"])

    marked = (rows.join(marks, "id", "left")
              .select("id", "text", F.coalesce("wanted", F.lit(False)).alias("wanted")))
    return (marked.mapInArrow(ask, message).groupBy("part").applyInArrow(answer, message)
            .groupBy("batch").applyInArrow(score, with_id(
                rows, "n_words long, target_loss double, background_loss double, score double")))
