"""Named corpus jobs over the tables of a folder: ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.llm import credentials, decontaminate, html_text, jaccard, language_id, line_dedup, mixing, packing, quality, ranked_search, substring_dedup, vector_codes


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model fitted on three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model, keep=(held_out.alias("held_out"),)).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, divergence from usual text, and verdict for every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with their places."""
    return credentials.find_secrets(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has."""
    return line_dedup.remove_repeats(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from benchmark items."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their 5-word shingles."""
    return jaccard.group_similar(_table(spark, folder, "documents"))


def documents_without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return substring_dedup.remove_repeated_strings(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of eight bytes, as hex digits, and how far it is from the vector."""
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.fit(vectors)
    coded = vector_codes.group_errors(vector_codes.encode(vectors.select("vec_id", "label", "embedding"), books), "label")
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of all sources with one and a half times their words."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    return mixing.mix(docs, F.col("words")).select("doc_id", "size", "source_size", "target", "taken")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
