"""Token ids in Parquet files that can be read selectively.

Format: one row per document in ascending ``doc_id`` order, over files whose
names sort in the same order.  Columns are

* ``doc_id``: the document;
* ``shard``, ``shard_start``: the file's number and the ids before the
  document in that file;
* ``n_tokens``: the document's ids, end id included;
* ``token_ids``: the ids as a list column.

Token ids are dictionary encoded (a vocabulary fits one dictionary page); the
ascending metadata columns are delta encoded.  Row groups and pages are small
and carry page indexes, so a filter on ``doc_id`` reads a few pages and a
metadata query reads no ids at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .encoding import encoder

FILE_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, token_ids array<int>"
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 2_000


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write the files to ``path``.

    A null text counts as empty and gives the end id alone.  Rows with a null
    or repeated ``doc_id`` are kept, nulls first, ties in a fixed order.  Other
    columns are ignored; an empty table gives files without rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    ordered = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .select("doc_id", "text"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        codec = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                ids = [codec.encode(text) + end for text in part.column("text").to_pylist()]
                sizes = np.fromiter((len(x) // 4 for x in ids), "i8", len(ids))
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)).astype("i4")),
                    pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(ids), shard, "i4")),
                     pa.array(start + ends - sizes), pa.array(sizes), lists],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    writer = ordered.mapInArrow(encode, FILE_SCHEMA).write
    for key, value in {"parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP_BYTES,
                       "parquet.page.size": PAGE_BYTES, "parquet.page.row.count.limit": PAGE_ROWS,
                       "parquet.enable.dictionary#doc_id": "false",
                       "parquet.enable.dictionary#shard_start": "false"}.items():
        writer = writer.option(key, value)
    writer.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the files plus ``start``: the ids of all documents before.

    Only one row per file is summed up to find where each file starts.
    Columns that a query does not use, ``token_ids`` above all, are not read.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_offset"))
    # One row per file: small enough to broadcast, so no ids are shuffled.
    return (rows.join(F.broadcast(starts), "shard")
            .withColumn("start", F.col("shard_offset") + F.col("shard_start")).drop("shard_offset"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``: the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [f for f in tokens.schema.fields if f.name != "token_ids"]

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            ends = lists.offsets.to_numpy().tolist()
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(sums, pa.int64())],
                names=[f.name for f in kept] + ["ids_crc32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", ids_crc32 bigint"
    return tokens.mapInArrow(checksum, schema)
