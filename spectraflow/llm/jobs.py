"""Corpus jobs: each applies one operator to a whole table of the corpus."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from ..sources.tables import load
from . import (
    bpe,
    exact_duplicates,
    importance_resampling,
    language_model,
    near_duplicates,
    nearest_neighbours,
    packing,
    page_text,
    quality_classifier,
    quality_rules,
    token_files,
    toxicity,
    vector_codes,
)
from .encoding import vocabulary_path
from .labelled import fold
from .storage import Workspace


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 ids; one row per piece."""
    docs = load(spark, tables_dir, "documents")
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), end_id=2, capacity=1024)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place and checksum from them."""
    docs = load(spark, tables_dir, "documents")
    path = job_folder(spark, "token-files")
    token_files.write_token_files(docs, path, vocabulary_path("word_bpe_49k.json"), end_id=2)
    tokens = token_files.with_checksums(token_files.read_token_files(spark, path))
    return tokens.select("doc_id", "start", "n_tokens", "ids_crc32")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a classifier that never sees the held-out fifth."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    weights = quality_classifier.train(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         quality_classifier.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity with a model that never sees the held-out quarter."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.train(docs.filter(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document and report the digests of ids and decoded text."""
    docs = load(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.round_trip_digests(F.col("text"), vocabulary_path("word_bpe_49k.json")).alias("d")
                       ).select("doc_id", "d.*")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents of equal text and mark the one that stays."""
    docs = load(spark, tables_dir, "documents")
    return exact_duplicates.group_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules whose cutoffs hold on all labelled documents."""
    docs, labels = load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels")
    measured = Workspace(spark, "quality-rules").store(
        quality_rules.measure(docs).select("doc_id", "m"), "counts")
    judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(measured, labels))
    return judged.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                         "base_failed", "kept")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    text = page_text.extract_text(load(spark, tables_dir, "pages"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned without the held-out tenth."""
    docs = load(spark, tables_dir, "documents")
    scored = language_model.score_documents(docs, fold(F.col("doc_id"), 10) != 0)
    return scored.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85 in 100 of their three-word shingles."""
    groups = near_duplicates.group_near_duplicates(load(spark, tables_dir, "documents"), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = load(spark, tables_dir, "embeddings")
    return nearest_neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with the error of each and of all vectors of its label."""
    codes, codebooks = vector_codes.encode_vectors(load(spark, tables_dir, "embeddings"), keep=("label",))
    codes = Workspace(spark, "compressed-vectors").store(codes, "codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of all documents whose words are most like those of the benchmark texts."""
    docs, target = load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")
    return importance_resampling.resample(docs, target, percent=10)
