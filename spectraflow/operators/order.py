"""Ordering spectra: natural file-name order, time order and label sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grammars import parse_file_time
from ..functions.numeric import format_fixed, label_value
from ..functions.text import natural_key
from .ranking import rank_within


def natural_order(files: DataFrame, group_col: str = "run_id", name_col: str = "file_name",
                  rank_col: str = "spectrum_idx") -> DataFrame:
    """Number files 0.. within each group in natural name order (``s2`` before ``s10``).

    Ties between equal keys go to the name's code points, then to the file id.
    """
    tie = [F.col("file_id")] if "file_id" in files.columns else []
    return rank_within(files, [group_col], [natural_key(F.col(name_col)), F.col(name_col), *tie], rank_col)


def with_file_time(files: DataFrame) -> DataFrame:
    """Add ``file_time`` (from ``t =`` in the name), ``label`` (2 decimals) and
    ``time_value`` (the label's number)."""
    t = parse_file_time(F.col("file_name"))
    return (files.withColumn("file_time", t)
            .withColumn("label", format_fixed(F.col("file_time"), 2))
            .withColumn("time_value", label_value(F.col("label"))))


def time_order(files: DataFrame, group_col: str = "run_id", rank_col: str = "spectrum_idx") -> DataFrame:
    """Number time-stamped files by label value, then raw time, then name."""
    tie = [F.col("file_id")] if "file_id" in files.columns else []
    return rank_within(files, [group_col],
                       [F.col("time_value"), F.col("file_time"), F.col("file_name"), *tie], rank_col)


def sort_labels(headers: DataFrame) -> DataFrame:
    """Reorder each matrix's labels naturally; equal labels keep their order.

    The labels of one matrix sit in its header row, so this is an in-row
    array sort: ``spectrum_idx`` is the new position, ``source_idx`` the old.
    """
    tagged = F.transform(F.col("labels"), lambda l, i: F.struct(natural_key(l).alias("k"),
                                                                 i.cast("bigint").alias("source_idx"),
                                                                 l.alias("label")))
    out = headers.select("matrix_id", "run_id", F.posexplode(F.array_sort(tagged)).alias("spectrum_idx", "s"))
    return out.select("matrix_id", "run_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"),
                      F.col("s.label").alias("label"), F.col("s.source_idx").alias("source_idx"))
