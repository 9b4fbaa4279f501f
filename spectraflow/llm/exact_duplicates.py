"""Exact deduplication with a keyed state that never expires.

Texts are compared after white-space runs have become single spaces.  Arriving
rows are streamed into a state kept on disk: per digest, the row that stays
(smallest id), where its content lies, and how many rows have come.  The state
is checkpointed, so later deliveries of documents could continue from it.
Equal digests are only hits: the full texts of a digest are compared, and
texts that differ in spite of equal digests are grouped by their full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import Workspace

# State on disk, without space reserved ahead in each of many small partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
OWN_COLUMNS = ("_row", "_digest", "_order")


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, arrivals: str, schema: str, checkpoint: str) -> DataFrame:
    """Stream new files of ``arrivals`` into the state below ``checkpoint`` and return the state.

    One row per digest: ``_digest``, ``keeper`` (order, row) and ``n`` rows.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        seen = spark.readStream.schema(schema).parquet(arrivals).groupBy("_digest").agg(
            F.min(F.struct("_order", "_row")).alias("keeper"), F.count("*").alias("n"))
        (seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(checkpoint)
    aggregates = state.schema["value"].dataType.names
    return state.select(F.col("key")["_digest"].alias("_digest"), F.col("value")[aggregates[0]].alias("keeper"),
                        F.col("value")[aggregates[1]].alias("n"))


def group_exact_duplicates(docs: DataFrame, digest=sha256) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``; no row is dropped.

    The row with the smallest ``doc_id`` of equal texts is kept, null ids last;
    of rows that also share the id exactly one is.  Input columns with the
    names of result columns are replaced.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "exact-duplicates")
    result = ("keep_id", "group_size", "kept", "text_sha256")
    own = [c for c in docs.columns if c not in result + OWN_COLUMNS]
    text = normalised(F.col("text"))
    content = work.store(docs.select(
        *own, F.monotonically_increasing_id().alias("_row"), digest(text).alias("_digest"),
        F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id")).alias("_order")), "content")
    order = content.schema["_order"].dataType.simpleString()
    state = work.store(update_state(spark, f"{work.root}/001-content", f"_row bigint, _digest string, _order {order}",
                                    work.path("state")), "groups")

    # The smallest and the largest text of a digest are the same bytes only if all its texts are.
    hits = state.filter("n > 1").select("_digest")
    texts = content.select("_digest", text.alias("content")).join(hits, "_digest", "left_semi")
    differ = work.store(texts.groupBy("_digest").agg(F.min("content").alias("first"), F.max("content").alias("last"))
                        .filter("first != last").select("_digest"), "differ")

    groups = state.select("_digest", F.lit(None).cast("string").alias("content"), "keeper", "n")
    grouped = content.join(groups.drop("content"), "_digest")
    if not differ.isEmpty():
        again = content.join(differ, "_digest", "left_semi").withColumn("content", text)
        exact = again.groupBy("content").agg(F.min(F.struct("_order", "_row")).alias("keeper"), F.count("*").alias("n"))
        grouped = grouped.join(differ, "_digest", "left_anti").unionByName(
            again.join(exact, "content").select(*grouped.columns))
    checksum = F.col("_digest") if digest is sha256 else sha256(text)
    return grouped.select(*own, F.col("keeper._order.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
                          (F.col("_row") == F.col("keeper._row")).alias("kept"), checksum.alias("text_sha256"))
