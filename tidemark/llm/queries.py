"""Corpus jobs over a folder of tables, each ``job(spark, tables_dir)`` over whole tables and texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (html_text, importance_resampling, language_id, lattice_dedup, license_scan, mixing, pii,
                          quality_classifier, quality_votes, sentencepiece_codec, simhash_dedup, suffix_dedup)
from tidemark.session import Tables


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to."""
    model = sentencepiece_codec.read_model(spark, sentencepiece_codec.default_model())
    coded = sentencepiece_codec.encode_and_decode(Tables(spark, tables_dir)("documents"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_model(docs: DataFrame) -> language_id.WordField | None:
    """The language field trained on documents that are not held out."""
    return language_id.learn(docs, ~held_out())


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, and whether the document was held out from training."""
    docs = Tables(spark, tables_dir)("documents")
    found = language_id.identify(docs, language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix in which sources weigh 1, 2, 3 in turn, at most three epochs."""
    return mixing.mix(Tables(spark, tables_dir)("documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(Tables(spark, tables_dir)("documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = html_text.extract_text(Tables(spark, tables_dir)("pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_votes.judge(Tables(spark, tables_dir)("documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences that every document's whole text, or one of its lines, states."""
    return license_scan.scan(Tables(spark, tables_dir)("documents"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return lattice_dedup.near_duplicate_vectors(Tables(spark, tables_dir)("embeddings"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of its places, and all spans with revealing terms."""
    found = pii.find_spans(Tables(spark, tables_dir)("documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stand earlier."""
    left = suffix_dedup.remove_repeats(Tables(spark, tables_dir)("documents"))
    cut = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", cut.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality, as learned from labelled ones that are not held out."""
    tables = Tables(spark, tables_dir)
    weights = quality_classifier.learn(tables("documents"), tables("labels"), ~held_out())
    return quality_classifier.score(tables("documents"), weights) \
        .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document for the benchmark's texts, and the 5 percent that are drawn by it."""
    tables = Tables(spark, tables_dir)
    return importance_resampling.resample(tables("documents"), tables("benchmark")) \
        .select("doc_id", "n_features", "weight", "score", "rank")
