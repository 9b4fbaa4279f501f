"""Best-fit packing of token sequences with certified bin counts.

Documents are cut into pieces of at most ``capacity`` ids and packed into
sequences.  Pieces of full length are sequences by themselves.  The others are
dealt over groups; each group packs its pieces by best-fit decreasing and
compares its number of sequences with a lower bound from dual-feasible
functions.  Where both agree the group is certified optimal.  Groups with a gap
exchange the pieces of their unfilled sequences and pack them again, and the
new packing is taken where it needs fewer sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoding import encoder
from .storage import Workspace
from .worker_cache import release

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, deal bigint"


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece of each document's ids, which end with ``end_id``.

    Only documents of more than ``capacity`` ids are cut; their first piece
    takes the remainder, all later ones are full.  A null text counts as
    empty.  ``deal`` is a well-mixed number for dealing pieces over groups.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text"), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, seen = encoder(vocabulary), TaskContext.get().partitionId() << 40
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(codec.encode(text.as_py()) + end)
                n = len(ids) // 4
                first = n % capacity or capacity
                starts = [0, *range(first, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    seen += 1
                    out.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), seen))
            if out:
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "deal"])

    return texts.mapInArrow(cut, PIECES).withColumn("deal", F.xxhash64("deal"))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most sequences that any dual-feasible function proves necessary.

    Two families are tried: ``cut`` rounds lengths above ``capacity - t`` up to
    a whole sequence and those below ``t`` down to nothing; ``round`` maps
    lengths to multiples of ``capacity / k``.  Sums use exact integers.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype("i8")
    sizes = np.arange(capacity + 1, dtype="i8")
    mass, number = np.cumsum(counts * sizes), np.cumsum(counts)
    best = -(-int(mass[-1]) // capacity)
    for t in range(1, capacity // 2 + 1):
        whole = int(number[-1] - number[capacity - t])
        middle = int(mass[capacity - t] - mass[t - 1])
        best = max(best, whole + -(-middle // capacity))
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        rounded = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * rounded).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each length (given in descending order), and each sequence's free room.

    Sequences are kept by free room, with one bit per room that occurs, so the
    tightest fit is found in constant time.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurs = 0
    room: list[int] = []
    sequence, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    for i, length in enumerate(lengths.tolist()):
        fits = occurs >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            s = by_room[free].pop()
            if not by_room[free]:
                occurs &= ~(1 << free)
        else:
            s, free = len(room), capacity
            room.append(capacity)
        sequence[i], offset[i] = s, capacity - free
        room[s] = free = free - length
        by_room[free].append(s)
        occurs |= 1 << free
    return sequence, offset, np.array(room, "i8")


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack each of ``groups`` groups; ``gap`` tells how far it is from its bound, ``free`` the sequence's room."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset", "gap", "free")]
    schema = (", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name in names)
              + ", sequence_id bigint, offset bigint, gap bigint, free bigint")

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        release()  # all texts are encoded by now
        rows = rows.select(names).sort_by([("length", "descending"), ("deal", "ascending")])
        lengths = rows.column("length").to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        gap = len(room) - lower_bound(lengths, capacity)
        added = {"sequence_id": (turn << 56) + (key[0].as_py() << 32) + sequence, "offset": offset,
                 "gap": np.full(len(lengths), gap), "free": room[sequence]}
        for name, values in added.items():
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        return rows

    group = F.pmod(F.xxhash64("deal", F.lit(turn)), F.lit(groups))
    return pieces.select(*names).groupBy(group.alias("group")).applyInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_size: int = 50_000, exchanges: int = 2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    ``group_size`` is the number of pieces one task packs at a time and
    ``exchanges`` how often groups with a gap exchange pieces.  Every piece is
    packed exactly once and offsets leave no gap within a sequence.
    Repeated rows are separate pieces; an empty table gives an empty result.
    """
    work = Workspace(pieces.sparkSession, "packing")
    pieces = work.store(pieces, "pieces")
    full = pieces.filter(F.col("length") == capacity).withColumn(
        "sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint"))
    short = pieces.filter(F.col("length") < capacity)
    n = short.count()
    packed = work.store(_pack_groups(short, max(1, -(-n // group_size)), 1, capacity), "packed")
    done = [full]
    for turn in range(2, 2 + exchanges):
        open_rows = (F.col("gap") > 0) & (F.col("free") > 0)
        loose = packed.filter(open_rows)
        n, before = loose.agg(F.count("*"), F.countDistinct("sequence_id")).first()
        if n == 0:
            break
        again = work.store(_pack_groups(loose, max(1, -(-n // (4 * group_size))), turn, capacity), "exchanged")
        if again.agg(F.countDistinct("sequence_id")).first()[0] >= before:
            break
        done.append(packed.filter(~open_rows))
        packed = again
    done.append(packed)
    columns = [c for c in pieces.columns if c != "deal"] + ["sequence_id", "offset"]
    out = done[0].select(*columns)
    for part in done[1:]:
        out = out.unionByName(part.select(*columns))
    return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Encode, cut and pack whole documents: one row per piece with its place in a sequence."""
    return pack_pieces(cut_pieces(docs, vocabulary, end_id, capacity), capacity)
