"""Training corpus from raw documents: filter, deduplicate and pack.

``run(spark, tables_dir)`` applies all stages to the ``documents`` table.  Each
stage takes what its predecessor kept, as Parquet below the session's
``spark.checkpoint.dir``, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spectraflow.llm import exact_duplicates, near_duplicates, packing, quality_classifier, quality_rules
from spectraflow.llm.encoding import vocabulary_path
from spectraflow.llm.storage import Workspace
from spectraflow.sources.tables import load

LEAST_QUALITY = 0.3


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with names for all but ``doc_id`` and ``text`` that no operator uses for its own columns."""
    return docs.select("doc_id", "text", *[
        F.col(f"`{name}`").alias(f"_given_{i}") for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")])


def bring_back(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows made of :func:`set_aside`."""
    return rows.select(*[name if name in ("doc_id", "text") else F.col(f"_given_{i}").alias(name)
                         for i, name in enumerate(docs.columns)])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at least ``LEAST_QUALITY``."""
    weights = quality_classifier.train(docs, load(spark, tables_dir, "labels"))
    return docs.filter(quality_classifier.score(F.col("text"), weights) >= LEAST_QUALITY)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; each is measured once."""
    work = Workspace(spark, "quality-rules")
    aside = set_aside(docs)
    measured = work.store(quality_rules.measure(aside), "measured")
    cutoffs = quality_rules.choose_cutoffs(measured, load(spark, tables_dir, "labels"))
    return bring_back(quality_rules.judge(measured, cutoffs).filter("kept"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return bring_back(exact_duplicates.group_exact_duplicates(set_aside(docs)).filter("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return bring_back(near_duplicates.drop_near_duplicates(set_aside(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all remaining documents in training sequences."""
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table and return the packed pieces."""
    work = Workspace(spark, "corpus-pipeline")
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
