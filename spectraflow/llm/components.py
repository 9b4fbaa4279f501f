"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Workspace


def merged(one: DataFrame, two: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join whose sides both grow with the corpus, so neither may pass through Spark's driver.

    Left to itself, Spark broadcasts a table by an estimate from its files, which can be many times too small.
    """
    return one.hint("merge").join(two, on, how)


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``edges`` (``a``, ``b``).

    Every turn points each node's larger neighbours, then its smaller ones, to
    the smallest node among them.  After a number of turns that grows with the
    logarithm of the graph every component is a star.  Turns are written to
    shared storage, so a lost executor repeats one turn at most.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before, state = None, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = merged(both.filter("b > a"), lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = merged(large, lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
        after = work.store(small.select("e.*").filter("a != b").distinct(), "stars")
        now = after.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if before is not None:
            work.drop(before)
        if now == state:
            break
        edges, before, state = after, after, now
    tops = after.select(F.col("b").alias("node")).distinct()
    return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        tops.withColumn("component", F.col("node")))
