"""Jobs over uploaded two-column spectrum files (``spectrum_files``).

Each job takes a session and the folder holding the lab tables and returns
a DataFrame; the ``write_*`` companions persist results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grammars import has_header_keyword, parse_file_time
from ..operators import align as A
from ..operators import bands as B
from ..operators import combine as C
from ..operators.order import natural_order, time_order, with_file_time
from ..session import read_if_exists
from ..sinks import files as sinks
from ..sources import spectrum_files as SFILES
from ..sources.tables import load

COMBINED_COLUMNS = ("run_id", "spectrum_idx", "source_file", "row_key", "wavenumber", "intensity")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "spectrum_files")


def spectrum_file_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of every current ``*.csv`` file: one row per data line.

    ``row_key`` is the line's 0-based number in the file.  A file's rows
    depend only on that file, so ingesting twice gives the same rows.
    """
    return SFILES.file_points_fast(SFILES.current_files(_files(spark, tables_dir)))


def spectrum_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable files, files without points and non-point lines, with reasons."""
    parsed = SFILES.parsed_files(SFILES.current_files(_files(spark, tables_dir)))
    return SFILES.file_rejects(parsed)


def latest_spectrum_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current file per (run, name) over all uploads, with upload counts."""
    f = _files(spark, tables_dir)
    return f.groupBy("run_id", "file_name").agg(
        F.max_by(F.struct("file_id", "uploaded_at"), F.struct("uploaded_at", "file_id")).alias("w"),
        F.count_distinct("file_id").cast("bigint").alias("n_uploads"),
        F.min("uploaded_at").alias("first_uploaded_at"),
    ).select("run_id", "file_name", "w.file_id", "w.uploaded_at", "n_uploads", "first_uploaded_at")


def detect_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each file's first line carries a header keyword."""
    flag = F.coalesce(has_header_keyword(SFILES.first_line(F.col("content"))), F.lit(False))
    # Judge before removing repeats, so that no text is shuffled.
    return _files(spark, tables_dir).select("file_id", "run_id", "file_name", flag.alias("has_header")).dropDuplicates(["file_id"])


def parse_file_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acquisition time after ``t =`` in each file name, NULL when absent."""
    f = _files(spark, tables_dir).dropDuplicates(["file_id"])
    return f.select("file_id", "run_id", "file_name", parse_file_time(F.col("file_name")).alias("file_time"))


def natural_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run folder's current files numbered in natural name order."""
    cur = SFILES.current_files(_files(spark, tables_dir).drop("content")).select("run_id", "file_id", "file_name")
    return natural_order(cur).select("run_id", "file_id", "file_name", "spectrum_idx")


def time_file_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-stamped current files ordered by their rounded time label."""
    cur = SFILES.current_files(_files(spark, tables_dir).drop("content")).select("run_id", "file_id", "file_name")
    cur = cur.filter(~F.lower("file_name").contains("static"))
    timed = with_file_time(cur).filter(F.col("file_time").isNotNull())
    return time_order(timed).select("run_id", "file_id", "file_name", "file_time", "label", "spectrum_idx")


def shared_bin_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files with two or more points in one 0.1 cm-1 bin."""
    parsed = SFILES.parsed_files(SFILES.current_files(_files(spark, tables_dir)))
    return parsed.select("run_id", "file_id", "file_name", F.inline(A.shared_bins(F.col("parsed.points"))))


def _combined(spark, tables_dir, mode="float", on_duplicate="error"):
    return C.combine_series(_files(spark, tables_dir), mode, on_duplicate)


def combine_spectrum_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's files aligned on the 0.1 cm-1 grid in natural name order;
    runs where a file has two points in one bin are left out."""
    return _combined(spark, tables_dir).points.select(*COMBINED_COLUMNS)


def combine_spectrum_folders_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`combine_spectrum_folders`, keeping a bin's earliest point."""
    return _combined(spark, tables_dir, on_duplicate="first").points.select(*COMBINED_COLUMNS)


def combine_spectrum_folders_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`combine_spectrum_folders`, averaging a bin's points."""
    return _combined(spark, tables_dir, on_duplicate="mean").points.select(*COMBINED_COLUMNS)


def combine_spectrum_folders_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`combine_spectrum_folders` with decimal binning (exact tenths keep their bin)."""
    return _combined(spark, tables_dir, mode="decimal").points.select(*COMBINED_COLUMNS)


def combined_matrix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the wide CSV matrix that :func:`write_combined` writes for each run."""
    return sinks.aligned_lines(_combined(spark, tables_dir).aligned).select("run_id", F.col("line_no").cast("int").alias("line_no"), "line")


def combine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and runs the series combine leaves out: unreadable files, files
    without points, and every file of a run where one file has two points in
    a bin.  Columns: ``run_id, file_id, file_name, reason``."""
    return _combined(spark, tables_dir).rejects


def combine_time_resolved_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-stamped files aligned, labelled with their time and ordered by it."""
    points = C.combine_time_resolved(_files(spark, tables_dir)).points
    return points.select("run_id", "spectrum_idx", "label", "file_time", "source_file", "row_key",
                         "wavenumber", "intensity")


def time_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files a time-resolved combine drops, with the first reason that applies."""
    return C.time_file_rejects(_files(spark, tables_dir))


def band_area_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area of every 50 cm-1 band through each time-resolved run, and its change since the run's start."""
    return B.band_areas(_files(spark, tables_dir), width=50.0)


def default_cutoff(files: DataFrame) -> DataFrame:
    """Cutoff used when none is given: 30 days before the latest upload."""
    return files.agg((F.max("uploaded_at") - F.expr("INTERVAL 30 DAYS")).alias("cutoff"))


def changed_runs(files: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Runs with any upload after the cutoff (one row per run)."""
    if cutoff is None:
        changed = files.filter(F.col("uploaded_at") > default_cutoff(files).scalar())
    else:
        changed = files.filter(F.col("uploaded_at") > F.lit(cutoff))
    return changed.select("run_id").distinct()


def refresh_combined_runs(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Recombine only the runs that received uploads after ``cutoff``.

    The file scan is semi-joined to the changed runs first, so unchanged
    runs are never parsed.
    """
    files = _files(spark, tables_dir)
    runs = changed_runs(files, cutoff)
    points = C.combine_series(files.join(runs, "run_id", "left_semi")).points
    return points.select(*COMBINED_COLUMNS)


# ---------------------------------------------------------------- writers

def write_combined(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "float",
                   on_duplicate: str = "error") -> None:
    """Write one wide CSV per run (``run_id=<id>/``) and the rejects as Parquet.

    Fails if ``out_dir`` exists, so a rerun never overwrites or re-reads it.
    """
    combined = _combined(spark, tables_dir, mode, on_duplicate)
    sinks.write_lines(sinks.aligned_lines(combined.aligned), f"{out_dir}/matrices", ["run_id"])
    sinks.write_parquet(combined.rejects, f"{out_dir}/rejects")


def write_time_resolved(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one wide CSV per run with time labels, plus the rejects."""
    combined = C.combine_time_resolved(_files(spark, tables_dir))
    sinks.write_lines(sinks.aligned_lines(combined.aligned), f"{out_dir}/matrices", ["run_id"])
    sinks.write_parquet(combined.rejects, f"{out_dir}/rejects")


def write_band_areas(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the band areas and, beside them, the files that have none."""
    sinks.write_parquet(band_area_traces(spark, tables_dir), f"{out_dir}/areas")
    sinks.write_parquet(B.band_area_rejects(_files(spark, tables_dir)), f"{out_dir}/rejects")


def write_points(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the points table partitioned by run and the rejects beside it."""
    parsed = SFILES.parsed_files(SFILES.current_files(_files(spark, tables_dir)))
    sinks.write_parquet(SFILES.file_points(parsed), f"{out_dir}/points", ["run_id"])
    sinks.write_parquet(SFILES.file_rejects(parsed), f"{out_dir}/rejects")


def replace_run_points(spark: SparkSession, tables_dir: str, points_dir: str,
                       cutoff: dt.datetime | None = None) -> None:
    """Re-ingest only runs with uploads after ``cutoff`` and replace their partitions."""
    files = _files(spark, tables_dir)
    runs = changed_runs(files, cutoff)
    current = SFILES.current_files(files.join(runs, "run_id", "left_semi"))
    sinks.replace_runs(SFILES.file_points_fast(current), points_dir, runs)


def refresh_combined_output(spark: SparkSession, tables_dir: str, combined_dir: str,
                            cutoff: dt.datetime | None = None) -> None:
    """Overwrite only the changed runs' partitions of a combined Parquet table."""
    runs = changed_runs(_files(spark, tables_dir), cutoff)
    sinks.replace_runs(refresh_combined_runs(spark, tables_dir, cutoff), combined_dir, runs)


def merge_current_files(spark: SparkSession, tables_dir: str, current_dir: str) -> None:
    """Merge uploads into a current-files table keyed by run and name.

    Stored rows keep the set of upload ids per name, so a merge is a max-by
    over stored and new rows plus a set union: replaying a batch changes
    nothing.  Only the touched runs' partitions are rewritten; the merged
    rows are checkpointed first because they are read from the same folder.
    """
    f = _files(spark, tables_dir)
    new = f.groupBy("run_id", "file_name").agg(
        F.max_by(F.struct("file_id", "uploaded_at"), F.struct("uploaded_at", "file_id")).alias("w"),
        F.collect_set("file_id").alias("upload_ids"), F.min("uploaded_at").alias("first_uploaded_at"),
    ).select("run_id", "file_name", "w.file_id", "w.uploaded_at", "upload_ids", "first_uploaded_at")
    old = read_if_exists(spark, current_dir)
    if old is not None:
        touched = old.select(*new.columns).join(new.select("run_id").distinct(), "run_id", "left_semi")
        both = touched.unionByName(new)
        new = both.groupBy("run_id", "file_name").agg(
            F.max_by(F.struct("file_id", "uploaded_at"), F.struct("uploaded_at", "file_id")).alias("w"),
            F.array_distinct(F.flatten(F.collect_list("upload_ids"))).alias("upload_ids"),
            F.min("first_uploaded_at").alias("first_uploaded_at"),
        ).select("run_id", "file_name", "w.file_id", "w.uploaded_at", "upload_ids", "first_uploaded_at")
        new = new.checkpoint(eager=True)
    sinks.replace_partitions(new.withColumn("n_uploads", F.size("upload_ids").cast("bigint")), current_dir, ["run_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_SPECTRUM_UPLOADS_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM spectrum_files),
w AS (SELECT run_id, file_name, file_id, uploaded_at FROM f
      QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY uploaded_at DESC, file_id DESC) = 1),
a AS (SELECT run_id, file_name, count(DISTINCT file_id) AS n_uploads, min(uploaded_at) AS first_uploaded_at
      FROM f GROUP BY run_id, file_name)
SELECT w.run_id, w.file_name, w.file_id, w.uploaded_at, a.n_uploads, a.first_uploaded_at
FROM w JOIN a USING (run_id, file_name)
"""

DETECT_FILE_HEADERS_SQL = r"""
WITH f AS (SELECT DISTINCT file_id, run_id, file_name, content FROM spectrum_files),
l AS (SELECT *, lower(replace(split_part(content, chr(10), 1), chr(13), '')) AS first FROM f)
SELECT file_id, run_id, file_name,
  coalesce(contains(first, 'wavenumbers') OR contains(first, 'cm^-1') OR contains(first, 'absorbance')
           OR contains(first, 'a.u.'), false) AS has_header
FROM l
"""

PARSE_FILE_TIMES_SQL = r"""
WITH f AS (SELECT DISTINCT file_id, run_id, file_name FROM spectrum_files),
s AS (SELECT *, regexp_replace(file_name, '\.[^.]*$', '') AS stem FROM f)
SELECT file_id, run_id, file_name,
  CASE WHEN regexp_matches(stem, 't\s*=\s*([\d.]+)')
       THEN TRY_CAST(regexp_extract(stem, 't\s*=\s*([\d.]+)', 1) AS DOUBLE) END AS file_time
FROM s
"""

BAND_AREA_TRACES_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM spectrum_files WHERE lower(file_name) LIKE '%.csv' AND NOT contains(lower(file_name), 'static')),
c AS (SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.[^.]*$', ''), 't\s*=\s*([\d.]+)', 1) AS DOUBLE) AS file_time
      FROM f QUALIFY row_number() OVER (PARTITION BY run_id, file_name ORDER BY uploaded_at DESC, file_id DESC) = 1),
l AS (SELECT run_id, file_id, file_time, string_split(replace(unnest(string_split(content, chr(10))), chr(13), ''), ',') AS p
      FROM c WHERE file_time IS NOT NULL),
n AS (SELECT run_id, file_id, file_time, trim(p[1]) AS x, trim(p[2]) AS y FROM l WHERE len(p) = 2),
d AS (SELECT run_id, file_id, file_time, CAST(x AS DOUBLE) AS w, avg(CAST(y AS DOUBLE)) AS i FROM n
      WHERE regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AND regexp_full_match(y, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
      GROUP BY ALL),
s AS (SELECT *, 50.0::DOUBLE * floor(w / 50) AS band_start, lag(w) OVER b AS pw, lag(i) OVER b AS pi
      FROM d WINDOW b AS (PARTITION BY file_id, run_id, floor(w / 50) ORDER BY w)),
a AS (SELECT run_id, file_id, file_time, band_start, sum((w - pw) * (i + pi) / 2) AS area
      FROM s WHERE pw IS NOT NULL GROUP BY ALL)
SELECT run_id, file_id, file_time, band_start, area,
  area - first_value(area) OVER (PARTITION BY run_id, band_start ORDER BY file_time, file_id) AS change
FROM a
"""
