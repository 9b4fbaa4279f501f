"""Text quality by logistic regression over hashed word n-grams.

Words and pairs of words are hashed into a fixed number of buckets.  Weights
are learned with follow-the-regularised-leader updates, one document at a
time, and a document's score is a sparse dot product through the logistic
function.  Two things that no single word shows become words of their own: a
word that repeats the one before, and a word in capitals.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .worker_cache import cached, release

TOKENS = re.compile(r"[^\W_]+|[^\w\s]+|_+")
REPEATED, CAPITALS = "<repeated>", "<capitals>"
BITS = 18
MAX_TRAINING_DOCS = 15_000


class WordHashes(dict):
    """32-bit hashes of words, remembered up to a fixed number."""

    def __init__(self, max_words: int = 500_000):
        super().__init__()
        self._max = max_words

    def __missing__(self, word: str) -> int:
        if len(self) >= self._max:
            self.clear()
        value = zlib.crc32(word.encode("utf-8", "replace")) * 2654435761 & 0xFFFFFFFF
        self[word] = value
        return value


def features(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a whole text's words and word pairs, and their values (a unit vector)."""
    words, before = [], None
    for token in TOKENS.findall(text):
        word = token.lower()
        if token.isalpha():
            if word == before:
                words.append(REPEATED)
            elif len(token) > 1 and token.isupper():
                words.append(CAPITALS)
            else:
                words.append(word)
            before = word
        else:
            words.append(word)
    if not words:
        return np.zeros(0, "i4"), np.zeros(0, "f4")
    single = np.fromiter(map(hashes.__getitem__, words), "u4", len(words))
    pairs = single[:-1] * np.uint32(0x9E3779B1) + single[1:]
    buckets, counts = np.unique(np.concatenate([single, pairs]) >> np.uint32(32 - BITS), return_counts=True)
    values = np.sqrt(counts)
    return buckets.astype("i4"), (values / np.sqrt(counts.sum())).astype("f4")


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, rate: float = 0.5,
        l1: float = 0.02, l2: float = 0.001) -> np.ndarray:
    """Weights of all buckets, then the intercept, after ``epochs`` passes in a fixed shuffled order."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            buckets, values, label = rows[k]
            at, values = np.append(buckets, size - 1), np.append(values, 1.0)  # wide copies of one row at a time
            w = weights(z[at], n[at])
            gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * values
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(z, n).astype("f4")


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          max_docs: int = MAX_TRAINING_DOCS) -> np.ndarray:
    """Learn weights from at most ``max_docs`` labelled documents of ``docs``, in one task.

    Without any labelled document all weights are 0 and every score is 0.5.
    """
    def hashed(batches):
        hashes = _hashes()
        for batch in batches:
            rows = [features(t, hashes) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([b for b, _ in rows], pa.list_(pa.int32())),
                 pa.array([v for _, v in rows], pa.list_(pa.float32()))], names=["doc_id", "label", "buckets", "values"])

    def learn(table: pa.Table) -> pa.Table:
        release()
        # Views of the rows in the order of their ids; a sorted table would be a second copy of all features.
        buckets, values, labels = (table.column(name) for name in ("buckets", "values", "label"))
        rows = [(buckets[i].values.to_numpy(), values[i].values.to_numpy(), labels[i].as_py())
                for i in pc.sort_indices(table, [("doc_id", "ascending")]).to_pylist()]
        weights = fit(rows)
        used = np.flatnonzero(weights)
        return pa.table({"bucket": pa.array(used, pa.int32()), "weight": pa.array(weights[used], pa.float32())})

    sample = (labelled_sample(docs, labels, label, max_docs)
              .select(F.col("doc_id").cast("bigint").alias("doc_id"), "label", "text")
              .mapInArrow(hashed, "doc_id bigint, label int, buckets array<int>, values array<float>"))
    learned = sample.groupBy().applyInArrow(learn, "bucket int, weight float").toPandas()
    weights = np.zeros((1 << BITS) + 1, "f4")
    weights[learned["bucket"].to_numpy("i8")] = learned["weight"].to_numpy("f4")
    return weights


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1 for each whole text; a null text counts as empty, which has no words
    and scores by the intercept alone."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        hashes = _hashes()
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            buckets, values = features(text or "", hashes)
            out[i] = weights[buckets] @ values + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return scored(text)


def _hashes() -> WordHashes:
    """The worker process's word hashes, kept between batches."""
    return cached(("word buckets",), WordHashes)
