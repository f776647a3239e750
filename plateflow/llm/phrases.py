"""Collocations by the stripes pattern: phrases whose words occur together more than apart.

A stripe belongs to a prefix of a phrase and counts the words that follow it.
A first pass counts words, the stripe of the empty prefix.  In the second, every
frequent word that a frequent word follows sends one row with the words after
it.  Rows that begin with the same two words meet in one partition.  Sorted,
they hold the stripes of all longer prefixes side by side: a run of rows with
equal first words is one element, and its length is the count.

So tasks send at most one row per word of the text, however many phrases are
frequent, and rare phrases are dropped where they are counted.  The merged
stripes hold all that is needed: their elements are the counts of extended
phrases, the stripe of the empty prefix adds up to the number of words, and the
largest element around a phrase says whether a longer phrase covers it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.llm.hashing import small_batches
from plateflow.llm.words import word_blocks

# Punctuation and line ends separate pieces, so no word can be a full stop, which stands for them all.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECES = bytes.maketrans(_ENDS, b"." * len(_ENDS))


def _numbered(texts: list[str]) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of the texts, and all words in order as numbers; 0 ends a piece."""
    numbers = defaultdict(int, {b".": 0})
    numbers.default_factory = numbers.__len__
    parts = [np.zeros(1, np.int64)]
    for text in texts:
        spaced = text.encode().lower().translate(_PIECES).replace(b".", b" . ") + b" ."
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words, _ in word_blocks(spaced, 0)]
    return list(numbers), np.concatenate(parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """For every language in a batch, its distinct words and all its words as numbers."""
    for batch in small_batches(batches, size=1 << 23):
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[lang].append(text or "")
        for lang, own in texts.items():
            yield lang, *_numbered(own)


def _count_words(docs: DataFrame, least: int) -> DataFrame:
    """(lang, word, count) for words that occur ``least`` times; the others are counted together, with a NULL ``word``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _read(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(words) - 1), pa.array(words[1:], pa.binary()).cast(pa.string()),
                 pa.array(np.bincount(ids, minlength=len(words))[1:])], ["lang", "word", "count"])

    return (docs.mapInArrow(run, "lang string, word string, count long")
            .groupBy("lang", "word").agg(F.sum("count").alias("count"))
            .groupBy("lang", F.when(F.col("count") >= least, F.col("word")).alias("word")).agg(F.sum("count").alias("count")))


def _stripes(docs: DataFrame, vocabulary: pa.Table, least: int, longest: int) -> DataFrame:
    """(lang, prefix, next, count) for phrases of 2 to ``longest`` words that occur ``least`` times.

    ``vocabulary`` has the frequent words (lang, word), ordered by language.  A
    word's number is its place there, from 1; 0 stands for no or a rare word.
    """
    columns = [f"words{i}" for i in range(0, longest, 2)]  # two numbers in each

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, first = {}, 1
        for lang, size in zip(*vocabulary["lang"].value_counts().flatten()):
            own = vocabulary["word"].slice(first - 1, size.as_py()).combine_chunks()
            frequent[lang.as_py()] = first, own.cast(pa.binary())
            first += len(own)
        for lang, words, ids in _read(batches):
            if lang not in frequent:
                continue
            first, own = frequent[lang]
            places = pc.index_in(pa.array(words, pa.binary()), own)
            numbers = pc.fill_null(pc.add(places.cast(pa.int64()), first), 0).to_numpy()
            text = np.concatenate([numbers[ids], np.zeros(longest, np.int64)])
            at = np.flatnonzero((text[:-1] > 0) & (text[1:] > 0))
            row = [text[at], text[at + 1]]
            for k in range(2, 2 * len(columns)):
                row.append(np.where(row[-1] > 0, text[at + k], 0) if k < longest else np.zeros_like(at))
            yield pa.RecordBatch.from_arrays([pa.array(a << 32 | b) for a, b in zip(row[::2], row[1::2])], columns)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, words = vocabulary["lang"].combine_chunks(), vocabulary["word"].combine_chunks()
        for batch in batches:
            row = [half for column in batch.columns for half in (column.to_numpy() >> 32, column.to_numpy() & 0xFFFFFFFF)]
            new = np.arange(len(batch)) == 0
            new[1:] |= row[0][1:] != row[0][:-1]
            for k in range(1, longest):
                new[1:] |= row[k][1:] != row[k][:-1]
                start = np.flatnonzero(new)
                counts = np.diff(start, append=len(batch))
                # The first and last run may go on in the batches around this one.
                kept = counts >= least
                kept[:1] = kept[-1:] = True
                kept &= row[k][start] > 0
                phrase = [pc.take(words, pa.array(number[start[kept]] - 1)) for number in row[:k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pc.take(langs, pa.array(row[0][start[kept]] - 1)), pc.binary_join_element_wise(*phrase[:-1], " "),
                     phrase[-1], pa.array(counts[kept])], ["lang", "prefix", "next", "count"])

    return (docs.mapInArrow(follow, ", ".join(f"{name} long" for name in columns))
            .repartition(columns[0]).sortWithinPartitions(*columns)
            .mapInArrow(merge, "lang string, prefix string, next string, count long")
            .groupBy("lang", "prefix", "next").agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def _share_of_chance(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with ``score`` = floor(1000 * a * n / (l * r)) of its weakest cut, in exact arithmetic."""
    words = F.split("phrase", " ")
    cuts = (phrases.select("lang", "phrase", "a", words.alias("words"),
                           F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
            .withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ")))
    cut = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
           .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
           .join(totals, "lang"))
    a, l, r, n = (F.col(name).cast("decimal(18,0)") for name in ("a", "l", "r", "n"))
    score = F.call_function("div", a * F.lit(1000).cast("decimal(4,0)") * n, l * r)
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 100, longest: int = 5,
                 covered_percent: int = 100, top: int = 2000, filter_bits: int = 1 << 27) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of every language that stand out most from chance.

    A phrase lies between punctuation marks or line ends, its words between
    blanks or tabs, with A-Z folded to a-z.  It must occur ``least`` times
    within its language.  A phrase is left out if a longer one that contains it
    occurs at least ``covered_percent`` percent as often.  Returns lang, rank,
    phrase, ``a`` (occurrences of the phrase), ``l`` and ``r`` (of its parts at
    the weakest cut), ``n`` (words of the language) and ``score``.  Ties go to
    the more frequent phrase, then to the smaller one.

    A NULL language is ``und``; NULL, empty and blank texts add nothing.  Repeated
    rows count each time; other columns are not read.  ``filter_bits`` is kept for
    existing callers and has no effect.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = _count_words(docs, least).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = words.where("word IS NOT NULL")
    stripes = _stripes(docs, frequent.select("lang", "word").toArrow().sort_by("lang"), least, longest)
    found = stripes.select("lang", "prefix", F.concat_ws(" ", "prefix", "next").alias("phrase"),
                           F.col("count").alias("a")).checkpoint()
    counted = found.select("lang", "phrase", "a").union(frequent)
    rest = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    around = (found.select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (found.select("lang", "phrase", "a").join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True))).drop("longer"))
    scored = _share_of_chance(free, counted, totals)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
