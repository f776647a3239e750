"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, source_dir)`` and works on all documents
that the stage before it kept.  All stages but the last return the columns of
the documents table.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import languages, mixing, near_duplicates, packing, personal_data
from plateflow.llm.columns import count_words
from plateflow.llm.sampling import held_out
from plateflow.llm.tokenizing import ranks_file
from plateflow.session import work_path
from plateflow.sources.reader import source_path

# The network's probability from which a document counts as written in an unknown language.
SURELY_FOREIGN = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no language that the network knows, and NULL, empty and letterless texts.

    A few words can belong to any language, so a document is dropped as foreign only when the network is sure.
    """
    network = languages.train_network(docs.where(~held_out(F.col("doc_id")))
                                      .select(F.col("doc_id").alias("id"), "text", "lang"), reject_foreign=True)
    whole = docs.select(F.struct("*").alias("row"))
    found = languages.identify_languages(whole, network, id_col="row", text_col="row.text")
    unsure = (F.col("score") > 0) & (F.col("score") < SURELY_FOREIGN)
    return found.where((F.col("lang_pred") != languages.UNDETERMINED) | unsure).select("id.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    Documents without an id are told apart by their texts, and stand for a group only if none in it has an id.
    """
    # NULL sorts first, so keys with an id come before those with a text.
    key = F.struct(F.when(F.col("doc_id").isNull(), F.sha2("text", 256)).alias("text"), "doc_id")
    keyed = docs.withColumn("document_key", key)
    groups = near_duplicates.near_duplicate_groups(keyed, id_col="document_key")
    kept = groups.where(F.col("id") == F.col("component_id")).select(F.col("id").alias("document_key"))
    # The join and the removal of repeated rows share one shuffle by key.
    return keyed.join(kept, "document_key", "left_semi").dropDuplicates(["document_key"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents of every source in proportion to its weight; small sources repeat."""
    return mixing.mix_sources(docs, count_words(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, ranks_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each stage's result to shared storage."""
    docs = spark.read.parquet(source_path(source_dir, "documents"))
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
