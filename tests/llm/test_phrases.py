"""Mined phrases against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from plateflow.llm import queries
from plateflow.llm.phrases import mine_phrases
from tests.llm.test_operators import SCHEMA, odd_texts, prose


def expected(docs: list[tuple[str | None, str | None]], least: int, longest: int, top: int) -> list[tuple]:
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        covered = {q[i:k] for q, a in found.items() for i in range(len(q)) for k in range(i + 2, len(q) + 1)
                   if k - i < len(q) and a >= count[q[i:k]]}
        ranked = []
        for phrase, a in found.items():
            if phrase not in covered:
                score, k = min((1000 * a * total[lang] // (count[phrase[:k]] * count[phrase[k:]]), k)
                               for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def documents() -> list[tuple[str | None, str | None]]:
    texts = [*odd_texts(), prose(5, 4000), "Now. and then; now\tAND  then! now and\nthen", "a a a a, a a", "'' \"x\" é É é"]
    return [(("en", "de", None)[i % 3], text) for i, text in enumerate(texts * 3)]


@pytest.mark.parametrize(("least", "longest", "top", "bits"), [(3, 5, 2000, 1 << 20), (6, 3, 40, 64), (2, 2, 10, 1 << 20)])
def test_phrases_match_plain_counting(spark, least, longest, top, bits):
    rows = [(i, text, lang, None, None, "x", 1, 2, 3, 0.5, 4) for i, (lang, text) in enumerate(documents())]
    found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least=least, longest=longest, top=top,
                         filter_bits=bits)
    assert sorted(map(tuple, found.collect())) == expected(documents(), least, longest, top)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_query_counts_within_languages(spark, tmp_path):
    rows = [("en", "salt and pepper. " * 60), ("en", "pepper and salt, " * 70), (None, "so so " * 101), ("de", "und so")]
    spark.createDataFrame(rows, "lang string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.common_phrases(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected(rows, 100, 5, 2000)


def test_tasks_send_at_most_one_row_per_word(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(1000))
    docs = spark.createDataFrame(spark.sparkContext.parallelize([("en", text)] * 10, 10), "lang string, text string")
    sent, map_batches = [], type(docs).mapInArrow

    def watch(self, *args):
        sent.append(map_batches(self, *args))
        return sent[-1]

    monkeypatch.setattr(type(docs), "mapInArrow", watch)
    found = mine_phrases(docs, least=10)
    assert sorted(map(tuple, found.collect())) == expected([("en", text)] * 10, 10, 5, 2000)
    assert max(rows.count() for rows in sent) <= 10 * 1000


def test_a_pair_followed_by_many_words_is_counted_across_batches(spark):
    rows = [("en", f"out of w{i % 700}, of w{i % 700} out") for i in range(30000)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, mine_phrases(docs, least=40).collect())) == expected(rows, 40, 5, 2000)
