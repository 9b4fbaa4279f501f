"""Jobs over stored wide matrices (``matrix_lines``).

Label jobs read only line 0 of each matrix; cell jobs keep the data lines
wide and work in-row, unpivoting only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import let
from ..functions.grammars import parse_first_number, parse_potential, parse_trailing_number
from ..functions.numeric import float_bin_key, decimal_bin_key, bin_wavenumber
from ..operators import label as L
from ..operators import select as S
from ..operators import settings as ST
from ..operators.correct import first_label_position, subtract_background_wide
from ..operators.order import sort_labels
from ..operators.ranking import rank_within
from ..operators.summary import cv_step_summary as _cv_step, lv_step_summary as _lv_step, matrix_shape
from ..session import materialize
from ..sinks import files as sinks
from ..sources import matrices as M
from ..sources.tables import load


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "matrix_lines")


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "runs")


def _settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "sweep_settings")


def matrix_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored matrix unpivoted: one row per data line and spectrum."""
    return M.matrix_points(_lines(spark, tables_dir)).select(
        "matrix_id", "run_id", "spectrum_idx", "line_no", "label", "wavenumber", "intensity")


def matrix_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header labels of every matrix in order, repeats kept."""
    return M.labels(_lines(spark, tables_dir)).select("matrix_id", "run_id", "spectrum_idx", "label", "axis_name")


def number_matrix_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spectrum's position and its matrix's spectrum count."""
    return M.labels(_lines(spark, tables_dir)).select("matrix_id", "run_id", "spectrum_idx", "label", "n_spectra")


def _parsed_labels(spark, tables_dir, parser) -> DataFrame:
    lab = M.labels(_lines(spark, tables_dir))
    return lab.select("matrix_id", "spectrum_idx", "label", parser(F.col("label")).alias("axis_value"))


def parse_potential_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potential of every label (first ``[-+]?\\d*\\.\\d+|\\d+`` match)."""
    return _parsed_labels(spark, tables_dir, parse_potential)


def parse_first_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First signed number of every label."""
    return _parsed_labels(spark, tables_dir, parse_first_number)


def parse_trailing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number ending every label, optionally followed by ``s``."""
    return _parsed_labels(spark, tables_dir, parse_trailing_number)


def _bin_lines(spark, tables_dir, key_fn) -> DataFrame:
    lines = _lines(spark, tables_dir).filter(F.col("line_no") >= 1)
    x = F.regexp_replace(F.substring_index("line", ",", 1), r"[\r ]+$", "").try_cast("double")
    out = lines.select("matrix_id", "line_no", x.alias("wavenumber"))
    out = out.filter(F.col("wavenumber").isNotNull() & ~F.isnan("wavenumber")
                     & (F.abs("wavenumber") != F.lit(float("inf"))))
    return out.withColumn("bin_key", key_fn(F.col("wavenumber"))).withColumn(
        "bin_wavenumber", bin_wavenumber(F.col("bin_key")))


def bin_wavenumbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line's wavenumber on the 0.1 cm-1 grid by floating-point floor division."""
    return _bin_lines(spark, tables_dir, float_bin_key)


def bin_wavenumbers_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line's wavenumber on the 0.1 cm-1 grid in decimal arithmetic."""
    return _bin_lines(spark, tables_dir, decimal_bin_key)


# ---------------------------------------------------------------- labelling

def _label_rows(spark, tables_dir) -> DataFrame:
    return M.labels(_lines(spark, tables_dir)).select("matrix_id", "run_id", "spectrum_idx", "n_spectra", "label")


def relabel_cv_matrices(spark: SparkSession, tables_dir: str, third_leg: str = "mirror") -> DataFrame:
    """Cyclic-sweep potential labels from the run's current cyclic setting."""
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    out = L.label_cv(_label_rows(spark, tables_dir).drop("label"), cv, third_leg)
    return out.select("matrix_id", "spectrum_idx", "label", "axis_value")


def relabel_cv_matrices_constant_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cyclic-sweep labels with the return leg at the scan rate over its true distance."""
    return relabel_cv_matrices(spark, tables_dir, third_leg="constant_rate")


def relabel_lv_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-sweep potential labels from the run's current linear setting."""
    lv = ST.latest(_settings(spark, tables_dir), "lv")
    out = L.label_lv(_label_rows(spark, tables_dir).drop("label"), lv)
    return out.select("matrix_id", "spectrum_idx", "label", "axis_value")


def relabel_time_matrices(spark: SparkSession, tables_dir: str, anchor: str = "mid") -> DataFrame:
    """Time labels splitting the run's duration evenly (interval midpoints)."""
    out = L.label_time(_label_rows(spark, tables_dir).drop("label"), _runs(spark, tables_dir), anchor)
    return out.select("matrix_id", "spectrum_idx", "label", "axis_value")


def relabel_time_matrices_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time labels at interval starts, two decimals."""
    return relabel_time_matrices(spark, tables_dir, anchor="start")


def shift_time_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels ending in a number shifted by the run's reference time."""
    out = L.shift_time_labels(_label_rows(spark, tables_dir), _runs(spark, tables_dir))
    return out.select("matrix_id", "spectrum_idx", "label", "old_label")


def time_label_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrices whose run has no positive duration, so time labels cannot be made."""
    h = M.headers(_lines(spark, tables_dir)).select("matrix_id", "run_id")
    ok = _runs(spark, tables_dir).filter(F.col("total_s") > 0).select("run_id")
    return h.join(ok, "run_id", "left_anti").withColumn("reason", F.lit("no positive duration"))


# ---------------------------------------------------------------- background

def _background_idx(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", F.coalesce(F.col("background_idx"), F.lit(0)).cast("bigint").alias("bg_idx"))


def _subtracted(spark, tables_dir, zero_background: bool) -> DataFrame:
    lines = _lines(spark, tables_dir)
    wide = M.wide_rows(lines).join(_background_idx(_runs(spark, tables_dir)), "run_id")
    return subtract_background_wide(wide, F.col("bg_idx"), zero_background)


def subtract_background_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matrix minus the run's background spectrum, cell by cell on each line."""
    out = M.unpivot(_subtracted(spark, tables_dir, False), with_labels=False)
    return out.select("matrix_id", "spectrum_idx", "line_no", "wavenumber", "intensity")


def subtract_background_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Background subtraction with the background spectrum written as zeros."""
    out = M.unpivot(_subtracted(spark, tables_dir, True), with_labels=False)
    return out.select("matrix_id", "spectrum_idx", "line_no", "wavenumber", "intensity")


def strongest_band_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each spectrum of a matrix rises and falls most against the run's background.

    Runs that are not registered use their first spectrum as background.  Ties go to the
    earlier line; a spectrum without any change has NULLs.
    """
    lines = _lines(spark, tables_dir)
    header = M.headers(lines).join(_background_idx(_runs(spark, tables_dir)), "run_id", "left").withColumn(
        "bg_idx", F.coalesce("bg_idx", F.lit(0)))
    usable = header.filter((F.col("bg_idx") >= 0) & (F.col("bg_idx") < F.col("n_spectra")))
    wide = M.wide_rows(lines, usable).join(usable.select("matrix_id", "bg_idx"), "matrix_id")
    # Spark sorts the rows of this aggregation, so most cells are left out before it.
    cells = S.extreme_cells(subtract_background_wide(wide, F.col("bg_idx")))
    points = M.unpivot(cells, with_labels=False).filter(F.col("intensity").isNotNull())
    change = F.col("intensity")
    place = lambda value: F.when(change.isNotNull(), F.struct(
        value.alias("value"), (-F.col("line_no")).alias("earlier"), "wavenumber"))
    found = points.groupBy("matrix_id", "spectrum_idx").agg(
        F.max(place(change)).alias("up"), F.max(place(-change)).alias("down"))
    labels = usable.select("matrix_id", F.posexplode("labels").alias("spectrum_idx", "label"))
    return labels.join(found, ["matrix_id", "spectrum_idx"], "left").select(
        "matrix_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"), "label",
        F.col("up.value").alias("max_change"), F.col("up.wavenumber").alias("max_wavenumber"),
        (-F.col("down.value")).alias("min_change"), F.col("down.wavenumber").alias("min_wavenumber"))


def background_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrices whose background position is beyond their spectra."""
    h = M.headers(_lines(spark, tables_dir)).join(_background_idx(_runs(spark, tables_dir)), "run_id")
    return h.filter(F.col("bg_idx") >= F.col("n_spectra")).select(
        "matrix_id", "run_id", "bg_idx", "n_spectra", F.lit("background position out of range").alias("reason"))


def subtract_background_by_label(spark: SparkSession, tables_dir: str, bg_label: str) -> DataFrame:
    """Each matrix minus the first spectrum labelled ``bg_label`` (exact match)."""
    wide = M.wide_rows(_lines(spark, tables_dir))
    b = first_label_position(F.col("labels"), F.lit(bg_label))
    out = M.unpivot(subtract_background_wide(wide.filter(b.isNotNull()), b), with_labels=False)
    return out.select("matrix_id", "spectrum_idx", "line_no", "wavenumber", "intensity")


# ---------------------------------------------------------------- selection

def thin_matrices_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First spectrum, every (skip+1)-th after it and the last, skip set per run."""
    lab = _label_rows(spark, tables_dir).join(_runs(spark, tables_dir).select("run_id", "skip_every"), "run_id")
    return S.thin_linear(lab, F.col("skip_every")).select("matrix_id", "spectrum_idx", "label")


def thin_skip_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose skip count is negative (invalid)."""
    return _runs(spark, tables_dir).filter(F.col("skip_every") < 0).select(
        "run_id", "skip_every", F.lit("negative skip").alias("reason"))


def _cv_stats(spark, tables_dir) -> DataFrame:
    # One row per matrix; checkpointed so that the filters of the thinning
    # and matching jobs are not pushed into the label parsing.
    return materialize(S.value_stats(M.headers(_lines(spark, tables_dir)), parse_potential))


def thin_matrices_cv(spark: SparkSession, tables_dir: str, step: float | None = None,
                     tol_pos: float | None = None, tol_neg: float | None = None) -> DataFrame:
    """Ends plus first and last spectra near the start, vertices and potential grid.

    The grid's step and how far above and below a target a label may lie are in
    volts; each defaults to the step suggested for the matrix.
    """
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    kept = S.thin_cv(_cv_stats(spark, tables_dir), cv, step, tol_pos, tol_neg)
    lab = M.labels(_lines(spark, tables_dir)).select("matrix_id", "spectrum_idx", "label")
    return lab.join(kept, ["matrix_id", "spectrum_idx"], "left_semi")


def thin_cv_rejects(spark: SparkSession, tables_dir: str, step: float | None = None) -> DataFrame:
    """Matrices that CV-aware thinning (to a given step, if any) leaves out, and why."""
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    return S.thin_cv_rejects(_cv_stats(spark, tables_dir), cv, step)


def write_thinned_cv(spark: SparkSession, tables_dir: str, out_dir: str, step: float | None = None,
                     tol_pos: float | None = None, tol_neg: float | None = None) -> None:
    """Write each matrix thinned as by :func:`thin_matrices_cv`, with all data lines, and those left out beside."""
    kept = thin_matrices_cv(spark, tables_dir, step, tol_pos, tol_neg)
    write_selected(spark, tables_dir, kept, f"{out_dir}/matrices")
    sinks.write_parquet(thin_cv_rejects(spark, tables_dir, step), f"{out_dir}/rejects")


def suggest_voltage_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested potential step per matrix from the spread of its potential labels."""
    return _cv_stats(spark, tables_dir).select("matrix_id", "n_values", "v_min", "v_max", "step")


def matrix_axis_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum and maximum of the first numbers in each matrix's labels."""
    s = S.value_stats(M.headers(_lines(spark, tables_dir)), parse_first_number)
    return s.select("matrix_id", "run_id", "n_values", "v_min", "v_max")


def match_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last spectrum near the start potential and each vertex."""
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    stats = _cv_stats(spark, tables_dir).filter((F.col("n_values") >= 2) & (F.col("step") != 0))
    return S.match_vertices(stats, cv)


def match_voltage_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last spectrum near each point of a uniform potential grid."""
    return S.match_grid(_cv_stats(spark, tables_dir))


def snap_crop_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's crop bounds snapped to values present in each matrix's labels."""
    s = S.snap_bounds(M.headers(_lines(spark, tables_dir)), _runs(spark, tables_dir))
    return s.select("matrix_id", "lo_rank", "hi_rank", "lo", "hi")


def crop_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectra whose time or potential lies between the snapped crop bounds."""
    s = S.snap_bounds(M.headers(_lines(spark, tables_dir)), _runs(spark, tables_dir))
    return S.crop_by_value(s).select("matrix_id", "spectrum_idx", "label", "axis_value", "lo", "hi")


def crop_matrices_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectra between the snapped ranks, applied to positions in file order."""
    s = S.snap_bounds(M.headers(_lines(spark, tables_dir)), _runs(spark, tables_dir))
    return S.crop_by_position(s).select("matrix_id", "spectrum_idx", "label")


def sort_matrix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectra reordered by natural order of their labels."""
    return sort_labels(M.headers(_lines(spark, tables_dir))).select("matrix_id", "spectrum_idx", "label", "source_idx")


# ---------------------------------------------------------------- summaries

def cv_step_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potential swept per spectrum under the run's latest cyclic setting."""
    cv = ST.latest(_settings(spark, tables_dir), "cv", valid_only=False)
    h = M.headers(_lines(spark, tables_dir)).select("matrix_id", "run_id", "n_spectra")
    return _cv_step(h, cv).select("matrix_id", "run_id", "setting_id", "n_spectra", "step_v",
                                  "start_inside", "is_valid")


def lv_step_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potential swept per spectrum under the run's latest linear setting."""
    lv = ST.latest(_settings(spark, tables_dir), "lv", valid_only=False)
    h = M.headers(_lines(spark, tables_dir)).select("matrix_id", "run_id", "n_spectra")
    return _lv_step(h, lv).select("matrix_id", "run_id", "setting_id", "n_spectra", "step_v", "is_valid")


def matrix_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of every matrix: labels, data lines, ragged lines, empty cells, repeats, CRLF."""
    return matrix_shape(_lines(spark, tables_dir))


# ---------------------------------------------------------------- composites

def cv_difference_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CV-labelled difference spectra: minus position 0, every third spectrum plus the last."""
    lines = _lines(spark, tables_dir)
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    labelled = L.label_cv(M.labels(lines).select("matrix_id", "run_id", "spectrum_idx", "n_spectra"), cv)
    # A matrix's kept positions and labels are fewer than those in its header line.
    kept = S.thin_linear(labelled, F.lit(2)).groupBy("matrix_id").agg(
        F.sort_array(F.collect_list(F.struct("spectrum_idx", "label"))).alias("kept"))
    wide = M.wide_rows(lines).join(kept, "matrix_id").withColumn("cells", let(F.col("cells"), lambda cells: F.transform(
        "kept", lambda k: F.get(cells, k["spectrum_idx"].cast("int")))))
    # Position 0 is always kept, and first.
    points = subtract_background_wide(wide, F.lit(0)).select("matrix_id", "line_no", "wavenumber", F.explode(
        F.arrays_zip("kept", F.col("cells").alias("intensity"))).alias("p"))
    return points.select("matrix_id", "p.kept.spectrum_idx", "p.kept.label", "line_no", "wavenumber", "p.intensity")


def split_matrices_to_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of one two-column CSV per matrix spectrum (header, then data lines)."""
    wide = M.wide_rows(_lines(spark, tables_dir))
    ranks = rank_within(wide.select("matrix_id", "line_no"), ["matrix_id"], ["line_no"], "_r")
    ranked = wide.select("matrix_id", "line_no", "wavenumber", "cells").join(ranks, ["matrix_id", "line_no"])
    cells = ranked.select("matrix_id", (F.col("_r") + 1).cast("int").alias("line_no"), "wavenumber",
                          F.posexplode("cells").alias("spectrum_idx", "intensity"))
    body = cells.select("matrix_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"), "line_no",
                        F.concat(sinks.number_text(F.col("wavenumber")), F.lit(","),
                                 sinks.number_text(F.col("intensity"))).alias("line"))
    head = M.labels(_lines(spark, tables_dir)).select(
        "matrix_id", "spectrum_idx", F.lit(0).alias("line_no"), F.lit("Wavenumbers,Absorbance").alias("line"))
    return head.unionByName(body)


# ---------------------------------------------------------------- writers

def write_relabelled(spark: SparkSession, tables_dir: str, new_labels: DataFrame, out_dir: str) -> None:
    """Write each matrix with its new labels and unchanged data lines."""
    sinks.write_lines(sinks.replace_header(_lines(spark, tables_dir), new_labels), out_dir, ["matrix_id"])


def write_selected(spark: SparkSession, tables_dir: str, kept: DataFrame, out_dir: str) -> None:
    """Write each matrix with only the kept columns and all data lines."""
    sinks.write_lines(sinks.select_columns(_lines(spark, tables_dir), kept), out_dir, ["matrix_id"])


def write_reordered(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write each matrix with its columns in natural label order, cells moved along."""
    order = sort_matrix_columns(spark, tables_dir).select("matrix_id", F.col("source_idx").alias("spectrum_idx"),
                                                          F.col("spectrum_idx").alias("_new"))
    keep = order.groupBy("matrix_id").agg(F.array_sort(F.collect_list(F.struct("_new", "spectrum_idx"))).alias("_o"))
    lines = _lines(spark, tables_dir).join(keep, "matrix_id")
    line = sinks.pick_fields(F.transform("_o", lambda o: o["spectrum_idx"]))
    out = lines.select("matrix_id", "line_no", line.alias("line"))
    sinks.write_lines(out, out_dir, ["matrix_id"])


def write_corrected(spark: SparkSession, tables_dir: str, out_dir: str, zero_background: bool = False) -> None:
    """Write each background-corrected matrix with its labels unchanged."""
    sub = _subtracted(spark, tables_dir, zero_background)
    body = sub.select("matrix_id", "line_no", F.concat_ws(",", sinks.number_text(F.col("wavenumber")),
                                                          F.array_join(F.transform("cells", sinks.number_text), ",", "")).alias("line"))
    head = _lines(spark, tables_dir).filter(F.col("line_no") == 0).join(sub.select("matrix_id").distinct(), "matrix_id", "left_semi")
    sinks.write_lines(head.select("matrix_id", "line_no", "line").unionByName(body), out_dir, ["matrix_id"])


def write_matrix_points(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write long points and a spectra table (matrix, position, label) as Parquet."""
    lines = _lines(spark, tables_dir)
    sinks.write_parquet(M.matrix_points(lines).drop("label"), f"{out_dir}/points", ["run_id"])
    sinks.write_parquet(M.labels(lines).select("matrix_id", "run_id", "spectrum_idx", "label"), f"{out_dir}/spectra")


def quarantine_ragged(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the ids of matrices with ragged lines to a quarantine table."""
    shape = matrix_shape_check(spark, tables_dir)
    sinks.write_parquet(shape.filter(F.col("ragged_lines") > 0), out_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LABELS_CTE = r"""
h AS (SELECT matrix_id, run_id,
        regexp_extract_all(',' || regexp_replace(line, '\r+$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
      FROM matrix_lines WHERE line_no = 0),
u AS (SELECT matrix_id, run_id, f[1] AS axis_raw, len(f) - 1 AS n_spectra,
        unnest(f[2:]) AS raw, generate_subscripts(f[2:], 1) - 1 AS spectrum_idx FROM h),
lab AS (SELECT matrix_id, run_id, spectrum_idx, n_spectra,
        CASE WHEN regexp_matches(raw, '^"((?:[^"]|"")*)"$')
             THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"$', 1), '""', '"') ELSE raw END AS label,
        CASE WHEN regexp_matches(axis_raw, '^"((?:[^"]|"")*)"$')
             THEN replace(regexp_extract(axis_raw, '^"((?:[^"]|"")*)"$', 1), '""', '"') ELSE axis_raw END AS axis_name
      FROM u)
"""

MATRIX_LABELS_SQL = "WITH " + _LABELS_CTE + r"""
SELECT matrix_id, run_id, spectrum_idx, label, axis_name FROM lab
"""

NUMBER_MATRIX_SPECTRA_SQL = "WITH " + _LABELS_CTE + r"""
SELECT matrix_id, run_id, spectrum_idx, label, n_spectra FROM lab
"""

PARSE_POTENTIAL_LABELS_SQL = "WITH " + _LABELS_CTE + r"""
SELECT matrix_id, spectrum_idx, label,
  CASE WHEN regexp_matches(label, '[-+]?\d*\.\d+|\d+')
       THEN TRY_CAST(regexp_extract(label, '[-+]?\d*\.\d+|\d+', 0) AS DOUBLE) END AS axis_value
FROM lab
"""

PARSE_FIRST_LABELS_SQL = "WITH " + _LABELS_CTE + r"""
SELECT matrix_id, spectrum_idx, label,
  CASE WHEN regexp_matches(label, '([-+]?\d*\.?\d+)')
       THEN TRY_CAST(regexp_extract(label, '([-+]?\d*\.?\d+)', 1) AS DOUBLE) END AS axis_value
FROM lab
"""

PARSE_TRAILING_LABELS_SQL = "WITH " + _LABELS_CTE + r"""
SELECT matrix_id, spectrum_idx, label,
  CASE WHEN regexp_matches(label, '([-+]?\d*\.?\d+)\s*s?$')
       THEN TRY_CAST(regexp_extract(label, '([-+]?\d*\.?\d+)\s*s?$', 1) AS DOUBLE) END AS axis_value
FROM lab
"""

MATRIX_AXIS_EXTENT_SQL = "WITH " + _LABELS_CTE + r""",
v AS (SELECT matrix_id, run_id,
        CASE WHEN regexp_matches(label, '([-+]?\d*\.?\d+)')
             THEN TRY_CAST(regexp_extract(label, '([-+]?\d*\.?\d+)', 1) AS DOUBLE) END AS x FROM lab),
m AS (SELECT DISTINCT matrix_id, run_id FROM h)
SELECT m.matrix_id, m.run_id, count(v.x) AS n_values, min(v.x) AS v_min, max(v.x) AS v_max
FROM m LEFT JOIN v USING (matrix_id, run_id) GROUP BY m.matrix_id, m.run_id
"""

THIN_MATRICES_LINEAR_SQL = "WITH " + _LABELS_CTE + r"""
SELECT lab.matrix_id, lab.spectrum_idx, lab.label FROM lab JOIN runs r USING (run_id)
WHERE r.skip_every IS NOT NULL AND r.skip_every >= 0
  AND (lab.spectrum_idx % (r.skip_every + 1) = 0 OR lab.spectrum_idx = lab.n_spectra - 1)
"""

RELABEL_TIME_MATRICES_SQL = "WITH " + _LABELS_CTE + r"""
SELECT lab.matrix_id, lab.spectrum_idx,
  printf('%.3f', (lab.spectrum_idx + 0.5::DOUBLE) * (r.total_s / lab.n_spectra)) || 's' AS label,
  CAST(printf('%.3f', (lab.spectrum_idx + 0.5::DOUBLE) * (r.total_s / lab.n_spectra)) AS DOUBLE) AS axis_value
FROM lab JOIN runs r USING (run_id) WHERE r.total_s > 0
"""

RELABEL_TIME_MATRICES_START_SQL = "WITH " + _LABELS_CTE + r"""
SELECT lab.matrix_id, lab.spectrum_idx,
  printf('%.2f', lab.spectrum_idx * (r.total_s / lab.n_spectra)) || 's' AS label,
  CAST(printf('%.2f', lab.spectrum_idx * (r.total_s / lab.n_spectra)) AS DOUBLE) AS axis_value
FROM lab JOIN runs r USING (run_id) WHERE r.total_s > 0
"""

BIN_WAVENUMBERS_SQL = r"""
WITH x AS (SELECT matrix_id, line_no,
             TRY_CAST(regexp_replace(split_part(line, ',', 1), '[\r ]+$', '') AS DOUBLE) AS wavenumber
           FROM matrix_lines WHERE line_no >= 1),
k AS (SELECT *, CAST(round((wavenumber - wavenumber % 0.1::DOUBLE) / 0.1::DOUBLE) AS BIGINT)
                - CASE WHEN wavenumber % 0.1::DOUBLE < 0 THEN 1 ELSE 0 END AS bin_key
      FROM x WHERE wavenumber IS NOT NULL AND isfinite(wavenumber))
SELECT matrix_id, line_no, wavenumber, bin_key, bin_key / 10.0::DOUBLE AS bin_wavenumber FROM k
"""

BIN_WAVENUMBERS_DECIMAL_SQL = r"""
WITH x AS (SELECT matrix_id, line_no,
             TRY_CAST(regexp_replace(split_part(line, ',', 1), '[\r ]+$', '') AS DOUBLE) AS wavenumber
           FROM matrix_lines WHERE line_no >= 1),
k AS (SELECT *, CAST(floor(CAST(wavenumber AS DECIMAL(24,6)) * 10) AS BIGINT) AS bin_key
      FROM x WHERE wavenumber IS NOT NULL AND isfinite(wavenumber))
SELECT matrix_id, line_no, wavenumber, bin_key, bin_key / 10.0::DOUBLE AS bin_wavenumber FROM k
"""


def write_split_csvs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one two-column CSV per matrix spectrum, numbered from 1 within each
    matrix (``matrix_id=<id>/spectrum=<k>/``); repeated labels give separate files."""
    lines = split_matrices_to_csvs(spark, tables_dir).withColumn("spectrum", F.col("spectrum_idx") + 1)
    sinks.write_lines(lines, out_dir, ["matrix_id", "spectrum"])


def write_cv_difference(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one labelled, corrected and thinned matrix per input matrix
    (``matrix_id=<id>/``): kept spectra in acquisition order, data lines in
    line order."""
    pts = cv_difference_spectra(spark, tables_dir).withColumn("row_key", F.col("line_no"))
    labels = pts.select("matrix_id", "spectrum_idx", "label").distinct()
    sinks.write_lines(sinks.wide_lines(pts, labels, ["matrix_id"]), out_dir, ["matrix_id"])
