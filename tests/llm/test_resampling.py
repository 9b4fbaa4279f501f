"""Importance resampling on made-up texts, against a plain-Python version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from spectraflow.llm import importance_resampling
from spectraflow.llm.importance_resampling import highest_reached, resample

SCHEMA = "doc_id long, text string, score double, found string"  # two names that the operator uses as well
WORDS = "Alpha beta GAMMA delta Épsilon zêta 42 x7 İota".split()


def plain_buckets(text, max_run, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_resample(rows, target, percent, least_words, max_run, buckets):
    found = [plain_buckets(text, max_run, buckets) for _, text in rows]
    s = Counter(b for _, bs in found for b in bs)
    t = Counter(b for text in target for b in plain_buckets(text, max_run, buckets)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    out = []
    for (doc_id, _), (n_words, bs) in zip(rows, found):
        weight = sum(map(gain, bs))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out.append([doc_id, len(bs), weight, score if doc_id is not None else None, n_words])
    able = sorted((-r[3], r[0], k) for k, r in enumerate(out) if r[3] is not None and r[4] >= least_words)
    ranks = {k: place + 1 for place, (*_, k) in enumerate(able[:percent * len(able) // 100])}
    return [(*r[:4], ranks.get(k)) for k, r in enumerate(out)]


@pytest.mark.parametrize("max_run,percent", [(1, 10), (2, 55), (3, 100)])
def test_matches_plain_python(spark, max_run, percent):
    r = random.Random(max_run)
    rows = [(i, r.choice([" ", "-", ", "]).join(r.choices(WORDS, k=r.randrange(40)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " ,; "), (203, "one"), (204, "long " * 20_000), (None, rows[1][1]), rows[3]]
    target = ["alpha beta alpha", "GAMMA", None, ""]
    docs = spark.createDataFrame([(*row, 0.5, "x") for row in rows], SCHEMA)
    wanted = spark.createDataFrame([(t, 0.5) for t in target], "text string, score double")
    got = resample(docs, wanted, percent=percent, least_words=5, max_run=max_run, buckets=50).collect()
    key = lambda row: [(x is not None, x) for x in row]
    assert sorted(map(tuple, got), key=key) == sorted(
        plain_resample(rows, target, percent, 5, max_run, 50), key=key)


def test_empty_tables_and_ties(spark):
    docs = spark.createDataFrame([(5, "a b c", 0.5, "x")] * 9, SCHEMA)
    ranks = [r["rank"] for r in resample(docs, docs.limit(0), percent=50, least_words=1).collect()]
    assert sorted(ranks, key=lambda x: x or 99) == [1, 2, 3, 4, None, None, None, None, None]
    assert resample(docs.limit(0), docs).count() == 0


def test_bisection_finds_the_exact_key(spark):
    keys = [-2 ** 63, -7, -7, 0, 3, 3, 3, 2 ** 62]
    frame = spark.createDataFrame([(k,) for k in keys], "k long")
    for wanted in range(1, len(keys) + 1):
        assert highest_reached(frame, frame.k, wanted) == sorted(keys, reverse=True)[wanted - 1]
    assert importance_resampling.HALVINGS == 4
