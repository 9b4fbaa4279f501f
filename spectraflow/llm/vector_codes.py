"""Compress vectors to one byte per part with codebooks learned from them.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook of entries, refined by rounds of assignment and averaging; a part is
then stored as the index of its nearest entry.

The nearest entry is found after an integer Walsh-Hadamard transform, which
multiplies every squared distance by the padded length.  Its coefficients are
compared in the order of their sign changes.  An entry whose partial sum already
exceeds the full distance of a likely one is dropped, so most entries are never
compared in full, and all sums stay integers, so no tie is lost to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Workspace
from .vectors import is_finite, matrix, width_of, with_fields

# Vectors of up to 512 integers below this bound have errors that fit 64 bits.
LARGEST = 2 ** 26
ROWS = 1024  # whose distances are in memory at a time


class Coded(NamedTuple):
    """Codes per vector, and the entries as an array of part, entry and position within the part."""
    codes: DataFrame
    codebooks: np.ndarray


@lru_cache
def sequency_order(n: int) -> np.ndarray:
    """Rows of the ``n``-point Hadamard matrix by their number of sign changes."""
    h = transform_rows(np.eye(n, dtype=np.int64))
    return np.argsort((h[:, 1:] != h[:, :-1]).sum(axis=1), kind="stable")


def transform_rows(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, half = rows.shape[1], 1
    out = rows
    while half < n:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), n)
        half *= 2
    return out


def spectra(*tables: np.ndarray) -> list[np.ndarray]:
    """Coefficients of zero-padded integer rows in sequency order.

    Python's integers take over where scaled squared distances could pass 64 bits.
    """
    width = tables[0].shape[1]
    n = 1 << max(0, width - 1).bit_length()
    largest = max(int(np.abs(rows).max(initial=0)) for rows in tables)
    kind = np.int64 if largest * n < 2 ** 30 else object
    return [transform_rows(np.pad(rows.astype(kind), ((0, 0), (0, n - width))))[:, sequency_order(n)] for rows in tables]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part and the squared distance; ties go to the lower index."""
    if not len(parts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, c = spectra(parts, entries)
    n = a.shape[1]
    step = max(1, n // 4)
    partial = sum((a[:, k, None] - c[None, :, k]) ** 2 for k in range(step))
    limit = ((a - c[partial.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(partial <= limit[:, None])
    total = partial[row, entry]
    for k in range(step, n, step):
        total = total + ((a[row, k:k + step] - c[entry, k:k + step]) ** 2).sum(axis=1)
        left = total <= limit[row]
        row, entry, total = row[left], entry[left], total[left]
    starts = np.searchsorted(row, np.arange(len(a)))
    least = np.minimum.reduceat(total, starts)
    hits = np.flatnonzero(total == least[row])
    first = hits[np.searchsorted(row[hits], np.arange(len(a)))]
    return entry[first], least // n


def assign(whole: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, one column per part."""
    n_parts, _, width = codebooks.shape
    codes, errors = (np.zeros((len(whole), n_parts), np.int64) for _ in range(2))
    for start in range(0, len(whole), ROWS):
        block = slice(start, start + ROWS)
        for p in range(n_parts):
            codes[block, p], errors[block, p] = nearest_entries(whole[block, p * width:(p + 1) * width], codebooks[p])
    return codes, errors


def refined(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each entry replaced by the floored average of its parts; unused entries stay."""
    n_parts, n_entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            rows = matrix(batch["whole"], n_parts * width, np.int64)
            codes, _ = assign(rows, codebooks)
            for p in range(n_parts):
                np.add.at(totals[p, :, :width], codes[:, p], rows[:, p * width:(p + 1) * width])
                np.add.at(totals[p, :, width], codes[:, p], 1)
        used = np.flatnonzero(totals[:, :, width])
        yield pa.record_batch({"entry": pa.array(used, pa.int32()),
                               "totals": pa.array(list(totals.reshape(-1, width + 1)[used]), pa.list_(pa.int64()))})

    found = whole.select("whole").mapInArrow(sums, "entry int, totals array<bigint>")
    found = found.select("entry", F.posexplode("totals")).groupBy("entry", "pos").agg(F.sum("col").alias("total"))
    totals = np.zeros((n_parts * n_entries, width + 1), np.int64)
    for entry, position, total in found.collect():  # one row per entry and position, whatever the input
        totals[entry, position] = total
    totals = totals.reshape(n_parts, n_entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)


def encode_vectors(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4, scale: int = 1024,
                   id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> Coded:
    """Code every vector by its nearest codebook entries.

    ``codes`` has ``id_col``, the columns in ``keep``, ``code`` (one index per
    part) and ``error`` (squared distances, summed over the parts).  Components
    are multiplied by ``scale`` and floored.  Codebooks start from the vectors
    with the smallest ids (null ids last, repeated ids by their components).

    Left out are null vectors and those with null or non-finite components or
    with integers of 2**26 or more, whose errors could pass 64 bits.  Shorter
    vectors, and lengths that the parts don't divide, are padded with zeros.  An
    empty table gives no codes and no entries.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "vector-codes")
    scaled = vectors.filter(is_finite(F.col(vector_col))).select(
        F.col(id_col).alias("id"), *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)],
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("whole"))
    small = scaled.filter(F.forall("whole", lambda x: F.abs(x) < LARGEST))
    whole = work.store(small.withColumn("whole", F.col("whole").cast("array<bigint>")), "integers")
    width = max(1, -(-width_of(whole, "whole") // n_parts))
    first = whole.orderBy(F.asc_nulls_last("id"), "whole").limit(n_entries).select("whole").toArrow()["whole"]
    codebooks = matrix(first, n_parts * width, np.int64).reshape(-1, n_parts, width).transpose(1, 0, 2)
    for _ in range(rounds if len(first) else 0):
        codebooks = refined(whole, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assign(matrix(batch["whole"], n_parts * width, np.int64), codebooks)
            yield (batch.drop_columns("whole").append_column("code", pa.array(list(codes), pa.list_(pa.int32())))
                   .append_column("error", pa.array(errors.sum(axis=1), pa.int64())))

    plain = whole.drop("whole")
    codes = whole.mapInArrow(coded, with_fields(plain, code="array<int>", error="bigint"))
    names = [F.col("id").alias(id_col)] + [F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)]
    return Coded(codes.select(*names, "code", "error"), codebooks)
