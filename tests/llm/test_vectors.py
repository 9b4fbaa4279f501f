"""Vector search and codes on small made-up vectors, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spectraflow.llm import nearest_neighbours, vector_codes

# Two extra columns share names that the operators use for themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double"


def odd_vectors(n=600, width=10, seed=3):
    """Clustered vectors, then copies, a scaled copy, and vectors that can't take part or are short."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((12, width))
    rows = [[float(np.float32(x)) for x in centres[i % 12] + 0.6 * r.standard_normal(width)] for i in range(n)]
    rows += [rows[7]] * 40 + [[2 * x for x in rows[7]], rows[8][:6], None, [], [0.0] * width,
                              [None] + rows[0][1:], [math.nan] + rows[0][1:], [math.inf] + rows[0][1:]]
    return [(i, row, i % 5 or None, "x", 0.5) for i, row in enumerate(rows)]


def usable(rows, zero=False):
    return [(i, v + [0.0] * (10 - len(v))) for i, v, *_ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(odd_vectors(), SCHEMA)


@pytest.mark.parametrize("leaf", [8_192, 64])
def test_nearest_vectors_match_all_pairs(vectors, monkeypatch, leaf):
    """With small leaves, queries visit several of them, and hot ones are cut into blocks."""
    monkeypatch.setattr(nearest_neighbours, "LEAF", leaf)
    monkeypatch.setattr(nearest_neighbours, "QUERIES", leaf)
    got = {}
    for r in nearest_neighbours.nearest(vectors, vectors.filter("vec_id % 3 = 1"), k=5, confidence=0.999).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids, rows = zip(*usable(odd_vectors()))
    ids, rows = np.array(ids), np.array(rows)
    norms = np.sqrt((rows * rows).sum(axis=1))
    assert sorted(got) == [i for i in ids if i % 3 == 1]
    same = 0
    for query, found in got.items():
        own = int(np.searchsorted(ids, query))
        cosine = (rows * rows[own]).sum(axis=1) / (norms * norms[own])
        cosine[own] = -2
        best = np.lexsort((ids, -cosine))[:5]
        assert sorted(found) == [1, 2, 3, 4, 5]
        assert [found[k][1] for k in range(1, 6)] == pytest.approx([cosine[np.searchsorted(ids, found[k][0])] for k in range(1, 6)])
        same += [found[k][0] for k in range(1, 6)] == ids[best].tolist()
    assert same >= 0.98 * len(got)


def test_few_vectors_and_repeated_ids(spark, vectors):
    rows = [(1, [1.0, 0.0], 1, "", 0.0), (2, [1.0, 1.0], 1, "", 0.0), (2, [0.0, 1.0], 1, "", 0.0), (1, [1.0, 0.0], 1, "", 0.0),
            (None, [1.0, 0.0], 1, "", 0.0)]
    few = spark.createDataFrame(rows, SCHEMA)
    found = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in nearest_neighbours.nearest(few, few).collect()]
    assert sorted(found) == [(1, 1, 2, 0.707107), (1, 2, 2, 0.0), (2, 1, 1, 0.0)]
    assert nearest_neighbours.nearest(few.limit(0), few.limit(0)).count() == 0
    assert nearest_neighbours.nearest(vectors.limit(0), few).count() == 0


def test_chi_square_quantile():
    draws = (np.random.default_rng(0).standard_normal((200_000, 16)) ** 2).sum(axis=1)
    assert (draws < nearest_neighbours.chi_square_quantile(0.97, 16)).mean() == pytest.approx(0.97, abs=2e-3)


@pytest.mark.parametrize("width,scale", [(1, 50), (5, 50), (16, 1_000), (4, 2 ** 40)])
def test_nearest_entries_are_exact(width, scale):
    """The last case leaves 64 bits behind."""
    r = np.random.default_rng(width)
    parts, entries = r.integers(-scale, scale, (300, width)), r.integers(-scale, scale, (40, width))
    entries[30:] = entries[:10]  # ties
    parts[:20] = entries[:20]
    index, error = vector_codes.nearest_entries(parts, entries)
    exact = ((parts[:, None].astype(object) - entries.astype(object)) ** 2).sum(axis=2)
    assert index.tolist() == exact.argmin(axis=1).tolist() and error.tolist() == exact.min(axis=1).tolist()


def test_codes_match_plain_rounds(spark, vectors):
    found = vector_codes.encode_vectors(vectors, n_parts=3, n_entries=20, rounds=3, scale=100, keep=("label", "id"))
    ids, rows = zip(*usable(odd_vectors(), zero=True))
    whole = np.zeros((len(ids), 3, 4), np.int64)  # ten components, padded to three parts of four
    whole.reshape(len(ids), 12)[:, :10] = np.floor(100 * np.array(rows))
    books = whole[:20].transpose(1, 0, 2).copy()
    for last in (False, False, False, True):
        distances = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for p in range(0 if last else 3):
            for e in set(codes[:, p].tolist()):
                books[p, e] = whole[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    got = {r.vec_id: r for r in found.codes.collect()}
    assert sorted(got) == list(ids) and (found.codebooks == books).all()
    for i, code, error in zip(ids, codes, distances.min(axis=2).sum(axis=1)):
        assert (got[i].code, got[i].error, got[i].id, got[i].label) == (code.tolist(), error, "x", i % 5 or None)
    assert vector_codes.encode_vectors(vectors.limit(0)).codes.count() == 0


def test_codes_of_null_ids_and_copies(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [3.0, -2.0]), (None, None)],
                                  "vec_id long, embedding array<double>")
    rows = vector_codes.encode_vectors(frame.withColumn("whole", F.lit(1)), n_parts=2).codes.collect()
    assert sorted((r.vec_id or 0, *r.code, r.error) for r in rows) == [(0, 0, 0, 0), (4, 0, 0, 0), (4, 1, 1, 0)]
