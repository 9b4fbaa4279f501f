"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores how much more often it occurs in toxic documents than in
others.  Counts are smoothed with a Dirichlet prior in proportion to the
word's frequency in the whole sample, and a word too rare to judge takes the
score of its first letters, which inflected forms share.  A linear scan finds
all maximal segments of positive total score.  Under the null model the
largest segment score of a text follows an extreme-value distribution whose
location grows with the logarithm of its length.  A document's score is a
calibrated probability from how far its best passage exceeds that law and how
far all its passages together exceed what clean text of its length holds.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .storage import Workspace

WORDS = re.compile(r"[^\W\d_]+")
MAX_TRAINING_DOCS = 25_000
PRIOR = 4.0  # documents that the Dirichlet prior is worth
LEAST_TOXIC = 3  # toxic documents that a form must occur in to be judged


def forms(word: str) -> list[str]:
    """A word and its first 4, 5 and 7 letters, which inflected forms share."""
    return [word, *(word[:k] + "*" for k in (4, 5, 7) if len(word) >= k)]


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float) -> np.ndarray:
    """How much likelier a form is in a toxic document than in a clean one, as a logarithm, at least 0.

    The Dirichlet prior spreads its documents over both kinds as the sample does.
    """
    a = PRIOR * n_toxic / max(n_toxic + n_clean, 1)
    b = PRIOR - a
    if not a or not b:
        return np.zeros(len(toxic))
    return np.maximum(np.log((toxic + a) / (n_toxic + a)) - np.log((clean + b) / (n_clean + b)), 0)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a score sequence, in one linear scan.

    Each candidate remembers the running total before and after it; a new one
    joins the latest candidate that started lower and ended no higher.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # start, end, total before, total after
    for i in np.flatnonzero(scores > 0).tolist():
        new = [i, i + 1, totals[i], totals[i + 1]]
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                break
            new[0], new[2] = found[j][0], found[j][2]
            del found[j:]
        found.append(new)
    return [(a, b, float(after - before)) for a, b, before, after in found]


class WordScores(dict):
    """Scores of words, remembered up to a fixed number."""

    def __init__(self, odds: dict[str, float], drift: float, max_words: int = 500_000):
        super().__init__()
        self._odds, self._drift, self._max = odds, drift, max_words

    def __missing__(self, word: str) -> float:
        if len(self) >= self._max:
            self.clear()
        value = max(self._odds.get(f, 0.0) for f in forms(word)) - self._drift
        self[word] = value
        return value

    def __reduce__(self):
        return WordScores, (self._odds, self._drift, self._max)


class ToxicityModel:
    """Scores of the forms that lean to toxic documents, and the calibration of segment scores.

    ``drift`` is taken off every word, so neutral text scores below zero.
    """

    def __init__(self, odds: dict[str, float], drift: float = 1.5):
        self.odds, self.drift = odds, drift
        self.decay, self.location = 1.0, 0.0
        self.per_word = 0.0
        self.weights = np.array([0.0, 0.0, -3.0])
        self._known = WordScores(odds, drift)

    def word_scores(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._known.__getitem__, words), "f8", len(words))

    def passages(self, text: str, significance: float = 0.01) -> list[tuple[int, int, float]]:
        """Word spans ``(start, end, score)`` that a clean text of this length reaches with at most this chance."""
        words = WORDS.findall(text.lower())
        least = self.location + (np.log(max(len(words), 1)) - np.log(-np.log1p(-significance))) / self.decay
        return [s for s in segments(self.word_scores(words)) if s[2] >= least]

    def measure(self, words: list[str]) -> tuple[int, float, float]:
        """Number of words, and the largest and the total score of all segments."""
        found = [s[2] for s in segments(self.word_scores(words))]
        return len(words), max(found, default=0.0), sum(found)

    def evidence(self, n_words: np.ndarray, best: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Standardised extreme value of the best segment, excess of all segments, and 1."""
        extreme = self.decay * (best - self.location) - np.log(np.maximum(n_words, 1))
        return np.stack([np.clip(extreme, -20, 20), np.clip(total - self.per_word * n_words, -20, 20),
                         np.ones(len(best))], 1)

    def probability(self, n_words: np.ndarray, best: np.ndarray, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(n_words, best, total) @ self.weights, -35, 35)))

    def calibrate(self, n_words: np.ndarray, best: np.ndarray, total: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the extreme-value law on clean documents, then a logistic curve on all of them.

        For a Gumbel law the standard deviation gives the decay and the mean
        the location.  Without documents of both kinds the defaults stay.
        """
        clean = toxic == 0
        if clean.sum() < 10 or toxic.sum() < 3:
            return
        self.decay = np.pi / np.sqrt(6) / max(best[clean].std(), 0.2)
        self.location = (best[clean] - np.log(np.maximum(n_words[clean], 1)) / self.decay).mean() \
            - np.euler_gamma / self.decay
        self.per_word = total[clean].sum() / max(n_words[clean].sum(), 1)
        x = self.evidence(n_words, best, total)
        w = np.array([0.0, 0.0, np.log(toxic.mean() / (1 - toxic.mean()))])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
            curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
            w -= np.linalg.solve(curvature, x.T @ (p - toxic) + 0.1 * w)
        self.weights = w


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic",
          max_docs: int = MAX_TRAINING_DOCS) -> ToxicityModel:
    """Learn from at most ``max_docs`` labelled documents of ``docs``.

    Forms are counted in the toxic documents first; those that occur in enough
    of them are then counted in the clean ones.  For the calibration each
    document is scored without its own counts.  Without toxic documents no
    word has a score and every text gets the same low probability.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    sample = work.store(labelled_sample(docs, labels, label, max_docs).select(
        (F.col("label") > 0).cast("int").alias("toxic"), "text"), "sample")

    def toxic_forms(batches):
        for batch in batches:
            counts = Counter(f for text in batch.column("text").to_pylist()
                             for f in {f for w in set(WORDS.findall(text.lower())) for f in forms(w)})
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["form", "n"])

    toxic = (sample.filter("toxic = 1").mapInArrow(toxic_forms, "form string, n bigint")
             .groupBy("form").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_TOXIC).toPandas())
    place = {f: i for i, f in enumerate(toxic["form"])}
    in_toxic = toxic["n"].to_numpy("i8")

    def present(words: set[str]) -> list[int]:
        return list({place[f] for w in words for f in forms(w) if f in place})

    def clean_forms(batches):
        totals, n = np.zeros(len(place), "i8"), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                totals[present(set(WORDS.findall(text.lower())))] += 1
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(place)), -1)), pa.array(np.append(totals, n))],
                                         names=["place", "n"])

    clean = (sample.filter("toxic = 0").mapInArrow(clean_forms, "place bigint, n bigint")
             .groupBy("place").agg(F.sum("n").alias("n")).toPandas().set_index("place")["n"])
    in_clean = clean.reindex(range(len(place)), fill_value=0).to_numpy("i8")
    n_toxic, n_clean = sample.filter("toxic = 1").count(), int(clean.get(-1, 0))
    odds = log_odds(in_toxic, in_clean, n_toxic, n_clean)
    model = ToxicityModel({f: float(odds[i]) for f, i in place.items() if odds[i] > 0})
    drift = model.drift

    def left_out(batches):
        for batch in batches:
            rows = []
            for text, y in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = WORDS.findall(text.lower())
                own = np.array(present(set(words)), "i8")
                own_odds = dict(zip(own.tolist(), log_odds(
                    in_toxic[own] - y, in_clean[own] - (1 - y), n_toxic - y, n_clean - (1 - y)).tolist()))
                score = {w: max(own_odds[place[f]] if f in place else 0.0 for f in forms(w)) - drift
                         for w in set(words)}
                scores = np.fromiter(map(score.__getitem__, words), "f8", len(words))
                found = [s[2] for s in segments(scores)]
                rows.append((len(words), max(found, default=0.0), sum(found, 0.0), y))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.float64(), pa.float64(), pa.int32()))],
                    names=["n_words", "best", "total", "toxic"])

    held = sample.mapInArrow(left_out, "n_words bigint, best double, total double, toxic int").toPandas()
    model.calibrate(*(held[c].to_numpy("f8") for c in ("n_words", "best", "total", "toxic")))
    work.drop(sample)
    return model


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability that each whole text is toxic; a null or empty text has no passage and scores lowest."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        found = [model.measure(WORDS.findall((text or "").lower())) for text in texts]
        return pd.Series(model.probability(*np.array(found, "f8").reshape(-1, 3).T))

    return scored(text)
