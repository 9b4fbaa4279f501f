"""Per-run and per-matrix summaries: sweep steps, shapes, catalog, duplicates.

Every summary is a grouped aggregate with partial aggregation on the map
side, so a run or matrix with very many rows adds work to many tasks rather
than to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sweep import start_inside
from ..functions.text import csv_fields, drop_trailing_cr
from ..sources.spectrum_files import is_csv_name


def cv_step_summary(spectra_counts: DataFrame, cv_latest: DataFrame) -> DataFrame:
    """Potential swept per spectrum under the latest cyclic setting (valid or not).

    ``spectra_counts`` has one row per series with ``run_id`` and
    ``n_spectra``.  ``step_v = r * (total / N)`` with ``total = h +
    n*(path/r)`` over the true path length; NULL for invalid settings.
    """
    c = F.col
    j = spectra_counts.join(cv_latest, "run_id")
    path = F.abs(c("e_vertex1") - c("e_begin")) + F.abs(c("e_vertex2") - c("e_vertex1")) + F.abs(c("e_begin") - c("e_vertex2"))
    total = c("t_eq") + c("n_scans").cast("double") * F.try_divide(path, c("scan_rate"))
    step = c("scan_rate") * F.try_divide(total, c("n_spectra").cast("double"))
    return j.select("*", F.when(c("is_valid"), step).alias("step_v"),
                    start_inside(c("e_begin"), c("e_vertex1"), c("e_vertex2")).alias("start_inside"))


def lv_step_summary(spectra_counts: DataFrame, lv_latest: DataFrame) -> DataFrame:
    """Potential swept per spectrum under the latest linear setting (valid or not)."""
    c = F.col
    j = spectra_counts.join(lv_latest, "run_id")
    total = c("t_eq") + F.try_divide(F.abs(c("e_end") - c("e_begin")), c("scan_rate"))
    step = c("scan_rate") * F.try_divide(total, c("n_spectra").cast("double"))
    return j.select("*", F.when(c("is_valid"), step).alias("step_v"))


def matrix_shape(lines: DataFrame) -> DataFrame:
    """Shape checks per matrix before it is unpivoted.

    ``n_labels`` from the header, data lines (``line_no >= 1``, non-empty),
    lines whose comma count does not fit the labels, empty or ``nan`` cells,
    labels repeating an earlier label and whether any line ends in CR.
    """
    c = F.col
    text = drop_trailing_cr(c("line"))
    head = lines.filter(c("line_no") == 0).select(
        "matrix_id", csv_fields(text).alias("_f"))
    head = head.select("matrix_id", F.slice("_f", 2, F.greatest(F.size("_f") - 1, F.lit(0))).alias("labels"))
    head = head.select("matrix_id", F.size("labels").cast("bigint").alias("n_labels"),
                       (F.size("labels") - F.size(F.array_distinct("labels"))).cast("bigint").alias("repeated_labels"))
    fields = F.split(text, ",")
    body = lines.select(
        "matrix_id", c("line_no"), text.alias("_t"), c("line").endswith("\r").alias("_cr"), fields.alias("_f"))
    is_data = (c("line_no") >= 1) & (c("_t") != "")
    cells = F.slice(c("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0)))
    n_empty = F.size(F.filter(cells, lambda x: (x == "") | (F.lower(x) == "nan")))
    agg = body.groupBy("matrix_id").agg(
        F.sum(F.when(is_data, 1).otherwise(0)).cast("bigint").alias("n_data_lines"),
        F.max(c("_cr").cast("int")).alias("_cr"),
        F.sum(F.when(is_data, n_empty).otherwise(0)).cast("bigint").alias("empty_cells"),
    )
    # Ragged lines need the header's width, so count them in a second pass
    # over per-(matrix, width) counts, which are tiny.
    widths = body.filter(is_data).groupBy("matrix_id", F.size("_f").alias("width")).count()
    j = widths.join(head, "matrix_id")
    ragged = j.groupBy("matrix_id").agg(
        F.sum(F.when(c("width") != c("n_labels") + 1, c("count")).otherwise(0)).cast("bigint").alias("ragged_lines"))
    out = head.join(agg, "matrix_id", "left").join(ragged, "matrix_id", "left")
    return out.select(
        "matrix_id", "n_labels", F.coalesce("n_data_lines", F.lit(0)).cast("bigint").alias("n_data_lines"),
        F.coalesce("ragged_lines", F.lit(0)).cast("bigint").alias("ragged_lines"),
        F.coalesce("empty_cells", F.lit(0)).cast("bigint").alias("empty_cells"),
        "repeated_labels", F.coalesce(c("_cr") == 1, F.lit(False)).alias("has_crlf"))


def run_catalog(runs: DataFrame, files: DataFrame, matrices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Ingestion overview per registered run."""
    c = F.col
    f = files.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_file_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.count_distinct(F.when(is_csv_name(c("file_name")), c("file_name"))).alias("n_current_csv"),
        F.max("uploaded_at").alias("last_upload"))
    m = matrices.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_matrices"))
    i = instruments.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_instrument_files"))
    out = runs.select("run_id", F.lower(F.trim("kind")).alias("kind")) \
        .join(f, "run_id", "left").join(m, "run_id", "left").join(i, "run_id", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "kind",
        F.coalesce(c("n_file_rows").cast("bigint"), z).alias("n_file_rows"),
        F.coalesce(c("n_files").cast("bigint"), z).alias("n_files"),
        F.coalesce(c("n_current_csv").cast("bigint"), z).alias("n_current_csv"),
        F.coalesce(c("n_matrices").cast("bigint"), z).alias("n_matrices"),
        F.coalesce(c("n_instrument_files").cast("bigint"), z).alias("n_instrument_files"),
        "last_upload")


def delivery_duplicates(files: DataFrame, settings: DataFrame) -> DataFrame:
    """Repeated deliveries per run: identical rows and names re-uploaded.

    Identical copies of a file or setting entry share its id, so the number
    of distinct rows is the number of distinct ids; counting ids keeps the
    file contents out of the shuffle.
    """
    c = F.col
    f = files.groupBy("run_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("file_id")).alias("repeated_file_rows"))
    names = (files.groupBy("run_id", "file_name").agg(F.count_distinct("file_id").alias("_ids"))
             .groupBy("run_id").agg(F.sum(F.when(c("_ids") >= 2, 1).otherwise(0)).alias("reuploaded_names")))
    s = settings.groupBy("run_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("setting_id")).alias("repeated_setting_rows"))
    out = f.join(names, "run_id", "full").join(s, "run_id", "full")
    z = F.lit(0)
    out = out.select(
        "run_id",
        F.coalesce(c("repeated_file_rows"), z).cast("bigint").alias("repeated_file_rows"),
        F.coalesce(c("reuploaded_names"), z).cast("bigint").alias("reuploaded_names"),
        F.coalesce(c("repeated_setting_rows"), z).cast("bigint").alias("repeated_setting_rows"))
    return out.filter((c("repeated_file_rows") != 0) | (c("reuploaded_names") != 0)
                      | (c("repeated_setting_rows") != 0))
