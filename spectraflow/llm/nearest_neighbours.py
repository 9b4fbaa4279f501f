"""Nearest vectors by cosine through a tiny index of random projections.

Unit vectors are projected to a few dimensions with Gaussian (2-stable) numbers.
The squared distance of two projections, divided by the squared distance of the
vectors, is then chi-square distributed.  So candidates are compared in the
order of their projected distance, and a search stops once a nearer vector would
have to show a projected distance that chi-square values hardly ever reach.

A kd-tree over the projections, fitted on a bounded sample, deals all vectors to
leaves.  Every query first searches its own leaf; with the distance found there,
the stopping test tells which other leaves could hold anything nearer.  Leaves
and queries meet in blocks of bounded size, and each block keeps its best rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import Workspace
from .vectors import is_finite, matrix, width_of, with_fields

DIMENSIONS = 16
SAMPLE = 32_768  # projections that the tree is fitted on
LEAF = 8_192  # vectors a leaf should hold, and the most that meet in one block
QUERIES = 4_096  # that meet in one block
STEP = 512  # candidates compared between two stopping tests
SLACK = 1e-9  # squared distance that rounding may add between equal directions
FOUND = "query bigint, id bigint, score double"


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """Value that a chi-square variable of an even number of dimensions exceeds with probability ``1 - chance``."""
    def above(x: float) -> float:
        return math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1e3
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if above(middle) > 1 - chance else (low, middle)
    return high


class Tree(NamedTuple):
    """Splits of a complete kd-tree: node ``i`` has the children ``2i + 1`` (up to the cut) and ``2i + 2``."""
    axis: np.ndarray
    cut: np.ndarray

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)


def fit_tree(points: np.ndarray, depth: int) -> Tree:
    """Halve the points ``depth`` times, each time at the median of the widest-spread axis."""
    axis, cut, parts = [], [], [points]
    for _ in range(depth):
        halves = []
        for part in parts:
            widest = int(part.std(axis=0).argmax())
            middle = float(np.median(part[:, widest]))
            axis.append(widest)
            cut.append(middle)
            right = part[:, widest] > middle
            halves += [part[~right], part[right] if right.any() else part]
        parts = halves
    return Tree(np.array(axis, np.int64), np.array(cut))


def closest(query: np.ndarray, own: int, near: np.ndarray, vectors: np.ndarray, norms: np.ndarray, copies: np.ndarray,
            limit: float, k: int, quantile: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``k`` nearest vectors and their cosines, by increasing projected distance ``near``.

    ``own`` is the query's row among the vectors, or -1; ``limit`` the squared
    distance of a ``k``-th neighbour that is known already.
    """
    order = np.flatnonzero(near < quantile * limit + SLACK)
    order = order[np.argsort(near[order])]
    rows, scores = np.zeros(0, np.int64), np.zeros(0)
    length = math.sqrt((query * query).sum())
    for start in range(0, len(order), STEP):
        if near[order[start]] >= quantile * limit + SLACK:
            break
        more = order[start:start + STEP]
        rows = np.concatenate([rows, more])
        scores = np.concatenate([scores, (vectors[more] * query).sum(axis=1) / (norms[more] * length)])
        best = np.lexsort((rows, -scores))[:k + 1]  # one more, for the query itself
        rows, scores = rows[best], scores[best]
        found = np.cumsum(copies[rows] - (rows == own))
        if found[-1] >= k:
            limit = min(limit, max(0.0, 2 - 2 * scores[np.searchsorted(found, k)]))
    return rows, scores


def search_blocks(cells: DataFrame, visits: DataFrame, width: int, k: int, quantile: float) -> DataFrame:
    """Best ``k`` rows that each query finds in each block of the leaves it visits."""
    sizes = cells.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF).alias("blocks")).join(
        visits.groupBy("leaf").agg(F.ceil(F.count("*") / QUERIES).alias("chunks")), "leaf")
    block, chunk = F.pmod(F.xxhash64("vector"), "blocks"), F.pmod(F.xxhash64("query"), "chunks")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    left = visits.join(sizes, "leaf").select("leaf", chunk.alias("chunk"), every("blocks").alias("block"),
                                             "query", "limit", "near", "vector")
    right = cells.join(sizes, "leaf").select("leaf", every("chunks").alias("chunk"), block.alias("block"),
                                             "ids", "near", "vector")

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        asked, ids, scores = [], [], []
        if len(queries) and len(found):
            vectors = matrix(found["vector"], width)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            near = matrix(found["near"], DIMENSIONS)
            copies = found["ids"].to_pylist()
            n_copies = np.array([len(c) for c in copies])
            row_of = {i: row for row, c in enumerate(copies) for i in c}
            wanted = zip(queries["query"].to_pylist(), queries["limit"].to_pylist(),
                         matrix(queries["near"], DIMENSIONS), matrix(queries["vector"], width))
            for query, limit, place, vector in wanted:
                rows, cosines = closest(vector, row_of.get(query, -1), ((near - place) ** 2).sum(axis=1), vectors,
                                        norms, n_copies, limit, k, quantile)
                for row, cosine in zip(rows.tolist(), cosines.tolist()):
                    others = [i for i in copies[row] if i != query]
                    asked += [query] * len(others)
                    ids += others
                    scores += [cosine] * len(others)
        return pa.table({"query": pa.array(asked, pa.int64()), "id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    keys = ["leaf", "chunk", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, confidence: float = 0.97,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, but for the query's own id.

    Both tables have ``id_col`` (integer) and ``vector_col``; other columns are
    ignored.   Returns ``query_id, rank, id_col, score``, ranks from 1, ties by
    smaller id.  A true neighbour is missed with probability ``1 - confidence``
    at most.  Queries get all other vectors where there are ``k`` or fewer.

    Rows without an id, and null, empty or zero vectors and those with null or
    non-finite components take no part on either side.  Shorter vectors are
    padded with zeros.  Equal vectors are compared once, whatever their number;
    an id that is repeated with other components takes part with each of them
    as a candidate, and with the smallest as a query.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "nearest-neighbours")
    quantile = chi_square_quantile(confidence, DIMENSIONS)

    def known(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return df.filter(F.col(id_col).isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)).select(
            F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))

    # Of equal vectors, k + 1 ids are enough for any query.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    distinct = known(vectors).withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_set("id")).alias("ids"))
    asked = known(queries).groupBy(F.col("id").alias("query")).agg(F.min("vector").alias("vector"))
    width = max(width_of(known(vectors), "vector"), width_of(known(queries), "vector"))
    normals = np.random.default_rng(0).standard_normal((width, DIMENSIONS))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], width)
            rows /= np.sqrt((rows * rows).sum(axis=1))[:, None]
            yield batch.append_column("near", pa.array(list(rows @ normals), pa.list_(pa.float64())))

    def projected(df: DataFrame) -> DataFrame:
        return df.mapInArrow(project, with_fields(df, near="array<double>"))

    points = work.store(projected(distinct), "points")
    sample = points.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).select("near").toArrow()
    sample = matrix(sample["near"], DIMENSIONS)
    depth = max(0, math.ceil(math.log2(max(1, points.count() / LEAF))))
    tree = fit_tree(sample, min(depth, max(0, int(math.log2(max(1, len(sample) / 16))))))

    @F.pandas_udf("bigint")
    def leaf_of(near: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(np.stack(near)))

    cells = work.store(points.withColumn("leaf", leaf_of("near")), "cells")
    work.drop(points)
    edges = [f(F.get("near", F.lit(i))) for f in (F.min, F.max) for i in range(DIMENSIONS)]
    boxes = cells.groupBy("leaf").agg(*edges).collect() or [[0] * (1 + 2 * DIMENSIONS)]  # one for an empty table
    boxes = np.array(boxes, np.float64)
    leaves, lowest, highest = boxes[:, 0].astype(np.int64), boxes[:, 1:1 + DIMENSIONS], boxes[:, 1 + DIMENSIONS:]

    def distances(near: np.ndarray) -> np.ndarray:
        return (np.maximum(0, np.maximum(lowest - near, near - highest)) ** 2).sum(axis=1)

    @F.pandas_udf("bigint")
    def own_leaf(near: pd.Series) -> pd.Series:
        return near.map(lambda place: leaves[distances(place).argmin()])

    @F.pandas_udf("array<bigint>")
    def other_leaves(near: pd.Series, own: pd.Series, limit: pd.Series) -> pd.Series:
        return pd.Series([leaves[(distances(place) < quantile * most + SLACK) & (leaves != leaf)]
                          for place, leaf, most in zip(near, own, limit)])

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    asked = work.store(projected(asked).withColumn("leaf", own_leaf("near")), "queries")
    first = work.store(best(search_blocks(cells, asked.withColumn("limit", F.lit(math.inf)), width, k, quantile)),
                       "own-leaf")
    reached = first.filter(F.col("rank") == k).select("query", F.greatest(2 - 2 * F.col("score"), F.lit(0.0)).alias("limit"))
    visits = asked.join(reached, "query", "left").fillna(math.inf, ["limit"]).withColumn(
        "leaf", F.explode(other_leaves("near", "leaf", "limit")))
    others = search_blocks(cells, visits, width, k, quantile)
    return best(first.drop("rank").unionByName(others)).select(
        F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
