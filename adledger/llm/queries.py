"""The operators applied to the whole ``documents`` table of a folder.

Each function takes a Spark session and the folder, and returns one row per
document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import host_quality, language_id, license_scan, piece_codec, repeated_passages, sharding, similar_documents, source_audit, source_mix, token_counts, url_filter, version_sketch
from adledger.sources.readers import read_table

PIECE_MODEL = "piece_bpe_32k.model"

#: Host, path and verdict of the hosts and sections that are let in or kept out.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, tables_dir, "documents")


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the SentencePiece model, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard; shards are nearly equal in bytes and keep equal texts together."""
    placed = sharding.assign_shards(documents(spark, tables_dir), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, that of an edited version, and how alike they are."""
    return version_sketch.fingerprint_versions(documents(spark, tables_dir))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's exact token count, and whether it passes a context of 4096 tokens."""
    return token_counts.count_tokens(documents(spark, tables_dir), piece_model(tokenizer_dir))


def encode_document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text again."""
    return piece_codec.encode_documents(documents(spark, tables_dir), piece_model(tokenizer_dir))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each license notice found in a document."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def match_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of documents with at least 75 % of their 5-word shingles in common."""
    return similar_documents.match_similar(documents(spark, tables_dir))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that also start elsewhere."""
    cut = repeated_passages.cut_repeated(documents(spark, tables_dir))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256", "cut.kept_text")


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that never sees one document in five (``held_out``)."""
    docs = documents(spark, tables_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language_id.learn_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language_id.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.lead").alias("lead"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix with weights 5, 2, 1 takes each document."""
    return source_mix.mix_sources(documents(spark, tables_dir))


def judge_document_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality counts and the verdict on it and its source."""
    return host_quality.judge_hosts(documents(spark, tables_dir))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the listed rule that covers it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def audit_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_audit.audit_sources(documents(spark, tables_dir))
