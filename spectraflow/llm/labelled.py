"""Folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """``crc32`` of the id as text modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int) -> DataFrame:
    """``doc_id``, ``text`` and integer ``label`` of at most ``max_docs`` labelled documents.

    The sample is the labelled ids with the smallest hashes, so it is the same
    in every run.  Ids without a label, null ids and null texts are left out;
    an id labelled twice takes its larger label.  The sampled ids are few
    enough to broadcast, whatever the size of the corpus.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(sample), "doc_id")
