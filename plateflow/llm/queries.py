"""Training-data jobs over a source folder: ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import alignment, domain_scores, fingerprints, languages, mixing, near_duplicates, packing
from plateflow.llm import personal_data, phrases, quality, toxicity, vectors, web_pages
from plateflow.llm.columns import count_words
from plateflow.llm.sampling import held_out
from plateflow.llm.tokenizing import ranks_file
from plateflow.sources.reader import source_path


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document and whether the quality rules keep it."""
    return quality.quality_report(_read(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken_rules")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-identical documents each document belongs to; one of each group is kept."""
    settings = near_duplicates.Settings(width=3, percent=85)
    groups = near_duplicates.near_duplicate_groups(_read(spark, source_dir, "documents"), settings=settings)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with the source's target."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("words"))
    plan = mixing.schedule(docs, F.col("words"))
    return plan.select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "finish")


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    rows = _read(spark, source_dir, "embeddings")
    found = vectors.nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data, and how often by kind."""
    found = personal_data.find_personal_data(_read(spark, source_dir, "documents")).select("doc_id", "spans")
    base = [kind.name for kind in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *map(_count, base),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))


def domain_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much closer each document is to documents labelled good than to the whole corpus."""
    good = _read(spark, source_dir, "labels").where("quality = 1")
    scored = domain_scores.cross_entropy_difference(_read(spark, source_dir, "documents"), good)
    return scored.withColumnRenamed("id", "doc_id")


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    packed = packing.pack_documents(_read(spark, source_dir, "documents"), ranks_file())
    return packed.select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of the labelled ones."""
    docs = _read(spark, source_dir, "documents")
    network = languages.train_network(docs.where(~held_out(F.col("doc_id")))
                                      .select(F.col("doc_id").alias("id"), "text", "lang"))
    found = languages.identify_languages(docs, network)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, source_dir, "documents")
    labels = _read(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    gains, scores = toxicity.train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"),
                                            labels.select(F.col("doc_id").alias("id"), "toxic"))
    found = toxicity.score_toxicity(docs, gains, scores)
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, source_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    found = web_pages.extract_main_text(pages, id_col="page")
    return found.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-identical fingerprints it belongs to."""
    groups = fingerprints.fingerprint_groups(_read(spark, source_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def common_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of every language whose words occur together far more often than by chance."""
    return phrases.mine_phrases(_read(spark, source_dir, "documents"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer fit together in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = alignment.align_tokens(_read(spark, source_dir, "documents"), ranks_file(), pieces,
                                   condense=lambda groups: sha256(groups).hexdigest())
    return found.withColumnsRenamed({"id": "doc_id", "groups": "groups_sha256"})
