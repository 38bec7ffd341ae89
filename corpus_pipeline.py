"""From raw documents to token ids: the stages of a training corpus, each stored and read again.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language_id, mixing, pii, sentencepiece_codec, simhash_dedup
from tidemark.llm.queries import language_model
from tidemark.session import Tables, scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the languages that the labelled ones teach."""
    return language_id.keep_identified(docs, language_model(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows are told apart by id and text, so that different texts under one id are judged each by its own;
    rows that agree in both are one document and stay together. Rows without an id come last in a group.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_key"))
    groups = simhash_dedup.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__row")).distinct()
    return docs.join(gone, row == F.col("__row"), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take personal data, and the terms that give it away, out of the texts."""
    return pii.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat, cut and leave out documents so that sources have their weight in the mix."""
    return mixing.apply_mix(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    model = sentencepiece_codec.read_model(spark, sentencepiece_codec.default_model())
    return sentencepiece_codec.encode_and_decode(docs, model).select("doc_id", "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("personal_data", without_personal_data),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written under the shared scratch folder and read as the next one's input."""
    docs = Tables(spark, tables_dir)("documents")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
