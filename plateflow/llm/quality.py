"""Rule-based quality filter, evaluated as one Spark projection.

``RULES`` is a table of thresholds.  Each row names a ratio of the measures
below and the range a document must fall in; ``quality_report`` compiles the
table into column expressions, so a scan, a projection and no shuffle decide
about every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.llm.columns import SPACES, bind, split_words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with", "as", "are",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "auf",
    "le", "la", "les", "de", "et", "des", "en", "un", "une", "du", "est", "que", "dans", "pour",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "no", "para", "al", "su",
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= top / bottom <= high`` (a bottom of 0 passes)."""

    name: str
    top: str
    bottom: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.02),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", high=0.3),
    Rule("words_with_letters", "n_letter_words", "n_words", low=0.7),
)


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Number of words covered by ``width``-word windows that occur more than once.

    Most texts repeat no window, which the number of distinct window hashes
    shows.  For the others the windows are sorted by hash, so equal ones
    become neighbours and the cost stays n log n for texts of any length.
    """
    def covered(hashes: Column) -> Column:
        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        repeated = bind(F.sort_array(windows), lambda ordered: F.filter(
            ordered, lambda w, j: F.coalesce(F.get(ordered, j - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, j + 1)["hash"] == w["hash"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
            lambda acc, at: F.struct(
                (at + F.lit(width)).alias("end"),
                (acc["covered"] + F.least(F.lit(width), at + F.lit(width) - acc["end"]))
                .alias("covered")),
            lambda acc: acc["covered"])

    def hashes(tokens: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(tokens) - F.lit(width)),
                           lambda i: F.xxhash64(*(F.get(tokens, i + F.lit(k)) for k in range(width))))

    return bind(words, lambda tokens: F.when(F.size(tokens) < width, F.lit(0)).otherwise(
        bind(hashes(tokens), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
             .otherwise(covered(h)))))


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules a document breaks."""
    broken = []
    for rule in rules:
        ratio = F.col(rule.top) / F.nullif(F.col(rule.bottom), F.lit(0))
        outside = (ratio < F.lit(rule.low)) | (ratio > F.lit(rule.high))
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                   max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its id, its measures, the broken rules and whether it is kept.

    A document fails outright with fewer than ``min_words`` words or when more
    than ``max_repeat_percent`` percent of its words lie in repeated three-word
    windows.  Otherwise the rules decide.  NULL and empty texts have no words
    and fail.  Repeated rows are judged separately and alike; columns other
    than the two named are not read, so their names cannot clash.
    """
    text = F.col("text")
    parts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).select(
        "doc_id", "text", split_words(text).alias("words"),
        F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                 lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"))
    measured = parts.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.length(F.array_join("words", "")), F.lit(0)).cast("long").alias("word_chars"),
        F.coalesce(F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", "")),
                   F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS)))
        .cast("long").alias("n_stop_words"),
        F.size(F.filter("words", lambda w: w.rlike(r"\p{L}"))).cast("long").alias("n_letter_words"))
    judged = measured.withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "broken_rules": _verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
