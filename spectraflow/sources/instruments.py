"""Binary instrument exports: single spectra (``.spa``) and series (``.srs``).

Decoding bytes is the one step Spark's built-in expressions cannot do, so a
small decoder runs on the executors through ``mapInPandas`` (Arrow batches,
one file per row).  Everything after it (NaN handling, reversal, exploding
to points, labelling) is ordinary DataFrame work.

The default decoder reads the layout the lab's export tool writes:
little-endian ``int32 N``, ``int32 P``, ``P`` float64 axis values, then
``N*P`` float64 intensities, spectrum after spectrum.  Callers with another
format pass their own ``decoder(content: bytes) -> (axis, matrix)``; a
decoder that raises sends the file to the rejects with its message.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoder runs in Python workers, which may not have this package on
# their path; ship this module's functions with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_SCHEMA = ("file_id long, run_id long, path string, kind string, n_spectra long, "
                  "axis array<double>, spectra array<array<double>>, error string")


class DecodeError(ValueError):
    """Raised by a decoder for content it cannot read."""


def decode_series(content: bytes, max_spectra: int | None = None):
    """Decode the documented layout into ``(axis, matrix)`` NumPy arrays.

    The content must be exactly ``8 + 8*P*(N+1)`` bytes with ``N, P >= 1``.
    Only the first ``max_spectra`` spectra are materialised when given.
    """
    import numpy as np

    if content is None or len(content) < 8:
        raise DecodeError("shorter than the 8-byte header")
    n, p = struct.unpack_from("<ii", content, 0)
    if n < 1:
        raise DecodeError(f"declares {n} spectra")
    if p < 1:
        raise DecodeError(f"declares {p} points")
    expected = 8 + 8 * p * (n + 1)
    if len(content) != expected:
        raise DecodeError(f"length {len(content)} bytes, header implies {expected}")
    axis = np.frombuffer(content, dtype="<f8", count=p, offset=8)
    keep = n if max_spectra is None else min(n, max_spectra)
    matrix = np.frombuffer(content, dtype="<f8", count=keep * p, offset=8 + 8 * p).reshape(keep, p)
    return axis, matrix


def file_kind(path: Column) -> Column:
    """``spa`` or ``srs`` from the extension in any case, else NULL."""
    low = F.lower(path)
    return F.when(low.endswith(".spa"), F.lit("spa")).when(low.endswith(".srs"), F.lit("srs"))


def _decoder_fn(decoder: Callable | None):
    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = {"file_id": [], "run_id": [], "path": [], "kind": [], "n_spectra": [], "axis": [],
                   "spectra": [], "error": []}
            for fid, rid, path, kind, content in zip(pdf["file_id"], pdf["run_id"], pdf["path"],
                                                     pdf["kind"], pdf["content"]):
                axis = spectra = None
                n = None
                err = None
                try:
                    keep = 1 if kind == "spa" else None
                    if decoder is None:
                        a, m = decode_series(bytes(content) if content is not None else None, keep)
                    else:
                        a, m = decoder(bytes(content) if content is not None else None)
                        m = m[:keep] if keep else m
                    if len(a) == 0 or len(m) == 0:
                        raise DecodeError("no spectra decoded")
                    axis = [float(x) for x in a] if not hasattr(a, "tolist") else a.tolist()
                    spectra = m.tolist() if hasattr(m, "tolist") else [list(r) for r in m]
                    n = len(spectra)
                except Exception as exc:  # every failure is reported per file
                    err = f"{type(exc).__name__}: {exc}"
                out["file_id"].append(fid)
                out["run_id"].append(rid)
                out["path"].append(path)
                out["kind"].append(kind)
                out["n_spectra"].append(n)
                out["axis"].append(axis)
                out["spectra"].append(spectra)
                out["error"].append(err)
            yield pd.DataFrame(out)

    return run


def decode(files: DataFrame, kinds=("spa", "srs"), decoder: Callable | None = None) -> DataFrame:
    """Decode instrument files of the given kinds, one output row per file.

    Output: ``file_id, run_id, path, kind, n_spectra, axis, spectra, error``.
    ``error`` is NULL for decoded files; ``.spa`` files keep only their first
    spectrum.  NaN values become NULL.
    """
    k = file_kind(F.col("path"))
    src = files.select("file_id", "run_id", "path", k.alias("kind"), "content").filter(F.col("kind").isin(*kinds))
    decoded = src.mapInPandas(_decoder_fn(decoder), DECODED_SCHEMA)
    no_nan = F.transform("spectra", lambda s: F.transform(s, lambda x: F.when(~F.isnan(x), x)))
    return decoded.withColumn("spectra", no_nan)


def rejects(decoded: DataFrame) -> DataFrame:
    """Files that failed to decode: ``file_id, run_id, path, reason``."""
    return decoded.filter(F.col("error").isNotNull()).select("file_id", "run_id", "path",
                                                              F.col("error").alias("reason"))


def _little_endian_int(content: Column, start: int) -> Column:
    """The signed 32-bit integer at a byte position, counted from 1."""
    digits = F.hex(F.substr(content, F.lit(start), F.lit(4)))
    unsigned = F.conv(F.concat(*[F.substring(digits, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("bigint")
    return F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned)


def header_rejects(files: DataFrame) -> DataFrame:
    """Files whose header or length rules out decoding by :func:`decode_series`, without decoding any.

    Columns and reasons are those of :func:`rejects`.
    """
    c = F.col
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    read = files.filter(file_kind(c("path")).isNotNull()).select(
        "file_id", "run_id", "path", size.alias("size"), _little_endian_int(c("content"), 1).alias("n"),
        _little_endian_int(c("content"), 5).alias("p"))
    # In decimals, since a damaged header can imply more bytes than 64 bits count.
    expected = 8 + 8 * c("p").cast("decimal(12,0)") * (c("n") + 1).cast("decimal(12,0)")
    text = lambda *parts: F.concat(F.lit("DecodeError: "), *[F.lit(x) if isinstance(x, str) else x.cast("string") for x in parts])
    reason = (F.when(c("size") < 8, text("shorter than the 8-byte header"))
              .when(c("n") < 1, text("declares ", c("n"), " spectra"))
              .when(c("p") < 1, text("declares ", c("p"), " points"))
              .when(c("size") != expected, text("length ", c("size"), " bytes, header implies ", expected)))
    return read.select("file_id", "run_id", "path", reason.alias("reason")).filter(c("reason").isNotNull())


def spectra_rows(decoded: DataFrame) -> DataFrame:
    """One row per decoded spectrum: ``spectrum_idx``, ``label`` and arrays.

    Series members are labelled ``Spectrum k`` from 1; a single spectrum
    takes its file name.
    """
    ok = decoded.filter(F.col("error").isNull())
    ex = ok.select("file_id", "run_id", "path", "kind", "n_spectra", "axis",
                   F.posexplode("spectra").alias("spectrum_idx", "intensities"))
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    label = F.when(F.col("kind") == "srs", F.concat(F.lit("Spectrum "), (F.col("spectrum_idx") + 1).cast("string"))) \
        .otherwise(name)
    return ex.withColumn("spectrum_idx", F.col("spectrum_idx").cast("bigint")).withColumn("label", label)


def points(spectra: DataFrame, *carried: str) -> DataFrame:
    """Explode spectrum rows to points: ``row_key`` is the axis position; ``carried`` columns come last."""
    z = F.arrays_zip(F.col("axis").alias("wavenumber"), F.col("intensities").alias("intensity"))
    ex = spectra.select("file_id", "run_id", "spectrum_idx", "label", *carried, F.posexplode(z).alias("row_key", "z"))
    return ex.select("file_id", "run_id", "spectrum_idx", "label", F.col("row_key").cast("bigint").alias("row_key"),
                     F.col("z.wavenumber").alias("wavenumber"), F.col("z.intensity").alias("intensity"), *carried)


def scan_instrument_files(spark: SparkSession, path: str, glob: str = "*.[sS][pPrR][aAsS]") -> DataFrame:
    """Read instrument files from a folder into the ``instrument_files`` shape.

    ``binaryFile`` gives one row per file with its bytes (at most 2 GiB per
    file); ``file_id`` is a hash of the path.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return raw.select(F.xxhash64("path").alias("file_id"), F.lit(None).cast("bigint").alias("run_id"),
                      "path", "content", F.col("modificationTime").alias("modified_at"))
