"""Stored wide matrices: ``Wavenumber`` then one column per spectrum.

A matrix arrives as one row per text line (``matrix_lines``).  Line 0 holds
the labels; every later line holds a wavenumber and one cell per spectrum.
Keeping the data lines wide is what makes most matrix jobs cheap: label
operations touch only the header row of each matrix, and cell arithmetic
such as background subtraction is a row-local array expression.  Only the
final unpivot multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import pad_to
from ..functions.numeric import NUMBER_PATTERN, parse_number
from ..functions.text import csv_fields, drop_trailing_cr


def headers(lines: DataFrame) -> DataFrame:
    """One row per matrix: ``matrix_id, run_id, axis_name, labels, n_spectra, has_cr``."""
    head = lines.filter(F.col("line_no") == 0)
    fields = csv_fields(drop_trailing_cr(F.col("line")))
    return head.select(
        "matrix_id", "run_id", fields.alias("_f"),
        F.col("line").endswith("\r").alias("header_cr"),
    ).select(
        "matrix_id", "run_id",
        F.get(F.col("_f"), 0).alias("axis_name"),
        F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0))).alias("labels"),
        "header_cr",
    ).withColumn("n_spectra", F.size("labels").cast("bigint"))


def labels(lines: DataFrame) -> DataFrame:
    """One row per label: ``matrix_id, run_id, spectrum_idx, label, n_spectra, axis_name``."""
    return headers(lines).select(
        "matrix_id", "run_id", "axis_name", "n_spectra",
        F.posexplode("labels").alias("spectrum_idx", "label"),
    ).select("matrix_id", "run_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"),
             "label", "n_spectra", "axis_name")


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a numeric first field, split into a wavenumber and raw cells."""
    body = lines.filter(F.col("line_no") >= 1)
    fields = F.split(drop_trailing_cr(F.col("line")), ",")
    return body.select(
        "matrix_id", "run_id", "line_no", fields.alias("_f"),
    ).select(
        "matrix_id", "run_id", "line_no",
        F.trim(F.get(F.col("_f"), 0)).alias("_x"),
        F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0))).alias("raw_cells"),
    ).filter(F.col("_x").rlike(NUMBER_PATTERN)).select(
        "matrix_id", "run_id", "line_no", F.col("_x").cast("double").alias("wavenumber"), "raw_cells")


def wide_rows(lines: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Data lines joined to their header, with exactly ``n_spectra`` parsed cells.

    Cells beyond the labels are dropped and missing cells are NULL.  The
    join is on ``matrix_id`` with one header row per matrix; adaptive
    execution broadcasts the header side when it is small and splits a
    matrix with very many lines when its partition is skewed.
    """
    header = headers(lines) if header is None else header
    data = data_lines(lines)
    joined = data.join(header.select("matrix_id", "labels", "n_spectra"), "matrix_id")
    cells = pad_to(F.transform("raw_cells", parse_number), F.col("n_spectra"))
    return joined.select("matrix_id", "run_id", "line_no", "wavenumber", "labels", "n_spectra",
                         cells.alias("cells"))


def unpivot(wide: DataFrame, with_labels: bool = True) -> DataFrame:
    """Long points from wide rows: one row per data line and spectrum."""
    if with_labels:
        z = F.arrays_zip(F.col("labels").alias("label"), F.col("cells").alias("intensity"))
        out = wide.select("matrix_id", "run_id", "line_no", "wavenumber",
                          F.posexplode(z).alias("spectrum_idx", "z"))
        return out.select("matrix_id", "run_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"),
                          "line_no", F.col("z.label").alias("label"), "wavenumber",
                          F.col("z.intensity").alias("intensity"))
    out = wide.select("matrix_id", "run_id", "line_no", "wavenumber",
                      F.posexplode("cells").alias("spectrum_idx", "intensity"))
    return out.select("matrix_id", "run_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"),
                      "line_no", "wavenumber", "intensity")


def matrix_points(lines: DataFrame) -> DataFrame:
    """Every stored matrix as long points with the spectrum's label."""
    return unpivot(wide_rows(lines))


def scan_matrix_files(spark: SparkSession, path: str, glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """Read wide CSV files from a folder into the ``matrix_lines`` shape.

    Each file is read whole so that line numbers are exact; ``matrix_id`` is
    a hash of the path and ``run_id`` is NULL (callers may attach one).
    """
    raw = (spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
           .select(F.col("value"), F.col("_metadata.file_path").alias("path")))
    return raw.select(
        F.xxhash64("path").alias("matrix_id"), F.lit(None).cast("bigint").alias("run_id"), "path",
        F.posexplode(F.split(F.col("value"), "\n")).alias("line_no", "line"),
    ).select("matrix_id", "run_id", "path", F.col("line_no").cast("int").alias("line_no"), "line")
