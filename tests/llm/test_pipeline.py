"""The corpus pipeline keeps the documents table's columns and its decisions take effect."""

from __future__ import annotations

import re

import corpus_pipeline
from plateflow.llm import languages, near_duplicates
from tests.test_plans import plan_text


def test_stages_on_the_small_corpus(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
        if number == 1:
            assert docs.select("doc_id").distinct().count() == docs.count() < counts[1]
        if number == 2:
            assert docs.where("text like '%<EMAIL>%'").count() > 0 and counts[3] == counts[2]
    assert docs.select("doc_id").distinct().count() > 0


def test_stages_on_no_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path / str(number))
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.count() == 0


def test_near_copies_without_an_id_are_dropped(spark):
    words = [f"word{i}" for i in range(200)]
    other = [f"other{i}" for i in range(200)]
    rows = [(7, " ".join(words)), (None, " ".join([*words, "end"])), (None, " ".join(other)),
            (None, " ".join([*other, "end"])), (None, " ".join(other)), (9, "alone"), (9, "alone"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(str(row.doc_id) for row in kept) == ["7", "9", "None", "None"]
    assert sorted((row.text or "")[:5] for row in kept) == ["", "alone", "other", "word0"]


def test_only_texts_in_unknown_languages_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", "12 %", None]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(foreign)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), sf001)
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where("text rlike '[A-Za-z]'").count()


def test_documents_are_read_by_one_python_step_for_their_full_sets(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f {i % 2}") for i in range(4)], "id long, text string")
    prints = near_duplicates._shingled(docs, near_duplicates.Settings()).checkpoint()
    needed = prints.where("id = 1").select("fingerprint")
    sets = near_duplicates._full_sets(needed, docs, prints, near_duplicates.Settings())
    assert plan_text(sets).count("MapInArrow") == 1
    assert [len(row.shingles) for row in sets.collect()] == [3]


def test_texts_inside_rows_reach_python_once(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string").selectExpr("struct(*) AS row")
    network = languages.ByteNetwork(["en"], languages.NetworkSettings())
    found = languages.identify_languages(docs, network, id_col="row", text_col="row.text")
    assert re.search(r"MapInArrow run\(id#\d+\)", plan_text(found))
    assert {row.id.doc_id: row.lang_pred for row in found.collect()} == {1: "en", 2: "und"}
