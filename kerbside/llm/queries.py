"""One named query per operator over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import (exact_documents, language_id, mixing, near_documents, near_embeddings, near_lines, packing, quality_rules,
                          secret_scan, toxicity, vector_codes)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The vocabulary that packing counts tokens with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each token piece of each document lies in the training sequences."""
    return packing.pack_documents(_documents(spark, data_dir), tokenizer_file())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the adaptive quality rules keep, with the measures they judge by."""
    return quality_rules.judge(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix(_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a third of the documents, by hash of the id, teach nothing."""
    docs, held_out = _documents(spark, data_dir), "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"
    models = toxicity.learn(docs.where(f"NOT {held_out}"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score(docs, models).selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", "CAST(score >= 0.7 AS INT) AS predicted", "worst_word", "worst_span")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document and of its stretches; a quarter of the documents teach nothing."""
    docs, held_out = _documents(spark, data_dir), "coalesce(crc32(CAST(doc_id AS STRING)) % 4 = 2, false)"
    model = language_id.learn(docs.where(f"NOT {held_out}"))
    return language_id.identify(docs, model).selectExpr("doc_id", f"{held_out} AS held_out", "lang_pred", "score", "spans")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other random strings."""
    return secret_scan.digest(secret_scan.scan(_documents(spark, data_dir)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, its number of links, and which document stays."""
    return near_documents.near_groups(_documents(spark, data_dir)).select("doc_id", "class_id", "n_links", "kept")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that stand elsewhere in the corpus, exactly or nearly."""
    return near_lines.drop_repeated_lines(_documents(spark, data_dir)).selectExpr(
        "doc_id", "text", "`removed lines` AS n_removed_lines")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicate vectors that each embedding belongs to, and its number of links."""
    return near_embeddings.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as 16 bytes, what that loses, and a digest of the codebooks that the bytes refer to."""
    codes, books = vector_codes.compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.selectExpr("vec_id", "lower(hex(code)) AS code", "error", "label_error", f"'{digest}' AS codebooks_sha256")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each group of texts that are equal but for white space."""
    return exact_documents.exact_groups(_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(text_digest)) AS text_sha256")
