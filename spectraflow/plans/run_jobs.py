"""Run-level jobs: settings, catalog, duplicates and the end-to-end pipelines.

The pipelines chain the operators the way a lab processes a run: combine the
files, label the spectra, subtract a background, thin and crop.  Every step
keeps to the small spectra table where it can.  Spectra are arrays of cells
while they are selected and corrected; only results are exploded to points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grammars import TRAILING_NUMBER_PATTERN, parse_file_time, parse_first_number, parse_trailing_number
from ..functions.numeric import format_fixed, label_value
from ..functions.sweep import with_cv_potential, with_lv_potential
from ..operators import combine as C
from ..operators import label as L
from ..operators import settings as ST
from ..operators.align import aligned_cells, explode_cells, file_bins
from ..operators.correct import reverse_intensities
from ..operators.summary import delivery_duplicates as _dups
from ..operators.summary import run_catalog as _catalog
from ..session import materialize, read_if_exists
from ..sinks import files as sinks
from ..sources import instruments as I
from ..sources.spectrum_files import current_files, parsed_files
from ..sources.tables import load


def _settings(spark, tables_dir):
    return load(spark, tables_dir, "sweep_settings")


def _runs(spark, tables_dir):
    return load(spark, tables_dir, "runs")


def current_sweep_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid cyclic and linear setting per run."""
    return ST.current(_settings(spark, tables_dir))


def sweep_settings_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting entry checked against the labelling rules."""
    return ST.validate(_settings(spark, tables_dir))


def run_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion overview of every registered run."""
    return _catalog(_runs(spark, tables_dir), load(spark, tables_dir, "spectrum_files").select(
        "run_id", "file_id", "file_name", "uploaded_at"),
        load(spark, tables_dir, "matrices").select("run_id"),
        load(spark, tables_dir, "instrument_files").select("run_id"))


def delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and setting entries delivered more than once, per run."""
    return _dups(load(spark, tables_dir, "spectrum_files").select("run_id", "file_id", "file_name"),
                 _settings(spark, tables_dir).select("run_id", "setting_id"))


# ---------------------------------------------------------------- helpers

def with_counts(spectra: DataFrame, group_col: str = "run_id") -> DataFrame:
    """Attach ``n_spectra`` (spectra per group) through a small aggregate."""
    n = spectra.groupBy(group_col).agg(F.count(F.lit(1)).cast("bigint").alias("n_spectra"))
    return spectra.join(n, group_col)


def snap_values(spectra: DataFrame, runs: DataFrame, value_col: str = "axis_value") -> DataFrame:
    """Crop bounds per run snapped to the nearest axis value, ties to the lower.

    ``min_by(v, (|v - bound|, v))`` is a partial aggregate, so a run with
    very many spectra never gathers its values in one place.  NULL bounds
    mean the smallest and largest value; reversed bounds swap.
    """
    # No filter on the value column: a filter on a derived column would be
    # pushed below its projections with every alias inlined.  min, max and
    # min_by skip NULLs (min_by skips NULL ordering keys) instead.
    b = spectra.join(runs.select("run_id", "crop_start", "crop_stop"), "run_id")
    v = F.col(value_col)
    agg = b.groupBy("run_id").agg(
        F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.min_by(v, F.when(v.isNotNull(), F.struct(F.abs(v - F.col("crop_start")), v))).alias("_s"),
        F.min_by(v, F.when(v.isNotNull(), F.struct(F.abs(v - F.col("crop_stop")), v))).alias("_e"),
        F.first("crop_start", ignorenulls=True).alias("crop_start"),
        F.first("crop_stop", ignorenulls=True).alias("crop_stop"))
    s = F.when(F.col("crop_start").isNull(), F.col("_min")).otherwise(F.col("_s"))
    e = F.when(F.col("crop_stop").isNull(), F.col("_max")).otherwise(F.col("_e"))
    return agg.select("run_id", F.least(s, e).alias("lo"), F.greatest(s, e).alias("hi"),
                      (F.col("crop_start").isNotNull() | F.col("crop_stop").isNotNull()).alias("has_bounds"))


def crop_spectra(spectra: DataFrame, runs: DataFrame, value_col: str = "axis_value") -> DataFrame:
    """Keep spectra between the run's snapped bounds; runs without bounds keep all."""
    bounds = snap_values(spectra, runs, value_col)
    j = spectra.join(bounds, "run_id", "left")
    keep = (~F.coalesce(F.col("has_bounds"), F.lit(False))
            | ((F.col(value_col) >= F.col("lo")) & (F.col(value_col) <= F.col("hi"))))
    return j.filter(F.coalesce(keep, F.lit(False))).drop("lo", "hi", "has_bounds")


def run_backgrounds(files: DataFrame, grids: DataFrame, runs: DataFrame) -> DataFrame:
    """Grid of each run with its background spectrum (``background_idx``, default 0) as cells beside it.

    ``background`` is NULL for runs whose background position is beyond their spectra.
    """
    position = F.coalesce(F.col("background_idx"), F.lit(0)).cast("bigint")
    chosen = files.select("run_id", "spectrum_idx", "bins").join(
        runs.select("run_id", position.alias("spectrum_idx")), ["run_id", "spectrum_idx"])
    cells = aligned_cells(chosen, grids).select("run_id", F.col("cells").alias("background"))
    return grids.join(cells, "run_id", "left")


def corrected_cells(files: DataFrame, backgrounds: DataFrame) -> DataFrame:
    """Aligned spectra minus their run's background; runs without one keep their cells."""
    aligned = aligned_cells(files, backgrounds)
    less = F.zip_with("cells", "background", lambda x, b: x - b)
    return aligned.withColumn("cells", F.when(F.col("background").isNull(), F.col("cells")).otherwise(less)).drop("background")


# ---------------------------------------------------------------- pipelines

def time_resolved_shift_crop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine time-stamped files, shift labels by ``ref_s`` and crop to the run's bounds.

    Runs without a reference time keep their labels.  The crop uses the
    shifted time values and snaps each bound to the nearest one.
    """
    runs = _runs(spark, tables_dir)
    res = C.combine_time_resolved(load(spark, tables_dir, "spectrum_files"))
    spectra = res.spectra.join(runs.select("run_id", "ref_s"), "run_id", "left")
    shifted = L.shift_time_labels(spectra.filter(F.col("ref_s").isNotNull()).drop("ref_s"), runs)
    unshifted = spectra.filter(F.col("ref_s").isNull()).drop("ref_s").withColumn("old_label", F.col("label"))
    labelled = shifted.unionByName(unshifted).withColumn("axis_value", parse_trailing_number(F.col("label")))
    kept = crop_spectra(labelled, runs)
    files = res.files.drop("label").join(
        kept.select("run_id", "spectrum_idx", "label", "old_label", "axis_value"), ["run_id", "spectrum_idx"])
    return explode_cells(aligned_cells(files, res.grids)).select("run_id", "spectrum_idx", "label", "old_label", "axis_value", "file_time",
                      "source_file", "row_key", "wavenumber", "intensity")


def series_to_cv_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode series files, flip unless rapid-scan, label with CV potentials.

    One row per spectrum and axis point.  Files whose run has a valid
    cyclic setting take its potentials as labels (``axis_value`` is the
    potential); the others keep their ``Spectrum k`` labels with a NULL
    ``axis_value``, so every decodable series file still yields its matrix.
    """
    runs = _runs(spark, tables_dir).select("run_id", "rapid_scan")
    spectra = I.spectra_rows(I.decode(load(spark, tables_dir, "instrument_files"), kinds=("srs",)))
    flipped = reverse_intensities(spectra.join(runs, "run_id", "left"),
                                  ~F.coalesce(F.col("rapid_scan"), F.lit(False))).drop("rapid_scan")
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    labelled = L.label_cv(flipped, cv)
    plain = flipped.join(cv.select("run_id"), "run_id", "left_anti").withColumn(
        "axis_value", F.lit(None).cast("double"))
    return I.points(labelled.unionByName(plain), "axis_value").select(
        "file_id", "run_id", "spectrum_idx", "label", "axis_value", "row_key", "wavenumber", "intensity")


def cv_labelled_time_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine each cyclic run's time-stamped files in time order and label
    the spectra with the potential of the run's current cyclic setting."""
    cv = ST.latest(_settings(spark, tables_dir), "cv")
    files = load(spark, tables_dir, "spectrum_files").join(cv.select("run_id"), "run_id", "left_semi")
    res = C.combine_time_resolved(files)
    spectra = with_counts(res.spectra.withColumnRenamed("label", "time_label"))
    labelled = L.label_cv(spectra, cv).select("run_id", "spectrum_idx", "label", "axis_value", "time_label")
    files = res.files.drop("label").join(labelled, ["run_id", "spectrum_idx"])
    return explode_cells(aligned_cells(files, res.grids)).select("run_id", "spectrum_idx", "label", "axis_value", "time_label", "file_time",
                      "source_file", "row_key", "wavenumber", "intensity")


def potentials_at_file_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potential of the run's cyclic sweep at each time-stamped file's own time.

    Missing or unevenly spaced files don't shift the others' potentials.
    """
    files = current_files(load(spark, tables_dir, "spectrum_files").drop("content")).filter(
        ~F.lower("file_name").contains("static"))
    timed = files.select("run_id", "file_id", "file_name", parse_file_time(F.col("file_name")).alias("file_time"))
    swept = timed.filter(F.col("file_time").isNotNull()).join(
        ST.latest(_settings(spark, tables_dir), "cv"), "run_id")
    return with_cv_potential(swept, "potential", time="file_time").select(
        "run_id", "file_id", "file_name", "file_time", "potential")


def process_all_runs_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that :func:`process_all_runs` leaves out, uncorrected, unthinned or uncropped, and why."""
    c, no = F.col, F.lit(False)
    runs = _runs(spark, tables_dir).withColumn("kind", F.lower(F.trim("kind")))
    binned = file_bins(parsed_files(current_files(load(spark, tables_dir, "spectrum_files"))))
    usable = binned.select("run_id", "file_name", "has_conflict", F.size("bins").alias("n")).filter(c("n") > 0)
    stamped = parse_file_time(c("file_name")).isNotNull() & ~F.lower("file_name").contains("static")
    spectra = usable.join(runs.select("run_id", "kind"), "run_id").filter(
        ~F.coalesce(c("kind") == "time", no) | stamped)
    found = spectra.groupBy("run_id").agg(
        F.count("*").alias("n_spectra"), F.max("has_conflict").alias("shared_bin"),
        F.max(c("file_name").rlike("[0-9]")).alias("numbered"))
    swept = ST.current(_settings(spark, tables_dir)).select("run_id", c("sweep").alias("kind"), F.lit(True).alias("swept"))
    r = runs.join(found, "run_id", "left").join(swept, ["run_id", "kind"], "left")
    background = F.coalesce("background_idx", F.lit(0))
    r = r.select("run_id", (c("n_spectra").isNull() | c("shared_bin")).alias("left_out"),
                 c("n_spectra").isNull().alias("_empty"),
                 ((background < 0) | (background >= c("n_spectra"))).alias("uncorrected"),
                 (c("skip_every") < 0).alias("unthinned"),
                 ((c("crop_start").isNotNull() | c("crop_stop").isNotNull())
                  & ~c("numbered") & c("swept").isNull()).alias("uncropped"))
    flags = ["uncorrected", "unthinned", "uncropped"]
    r = r.select("run_id", "left_out", "_empty", *[(~c("left_out") & F.coalesce(c(f), no)).alias(f) for f in flags])
    reason = F.concat_ws("; ", F.when(c("left_out") & c("_empty"), "no spectra"),
                         F.when(c("left_out") & ~c("_empty"), "two points of a file share a bin"),
                         F.when(c("uncorrected"), "background position out of range"),
                         F.when(c("unthinned"), "negative skip"), F.when(c("uncropped"), "no axis values to crop by"))
    return r.filter(c("left_out") | c("uncorrected") | c("unthinned") | c("uncropped")).select(
        "run_id", "left_out", *flags, reason.alias("reason"))


def process_all_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of :func:`processed_spectra`: one row per kept spectrum and bin, with ``run_id, kind,
    spectrum_idx, label, axis_value, source_file, row_key, wavenumber, intensity``."""
    return explode_cells(processed_spectra(spark, tables_dir)).select(
        "run_id", "kind", "spectrum_idx", "label", "axis_value", "source_file", "row_key", "wavenumber", "intensity")


def processed_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process every run end to end, by its kind.

    * ``time`` runs combine their time-stamped files in time order; their
      labels are the file times, shifted by ``ref_s`` when it is set.
    * other runs combine their files in natural name order; ``cv`` and
      ``lv`` runs are labelled with the potential of their current sweep
      setting (file names stay when a run has none), the rest keep their
      file names.
    * each run's background spectrum (``background_idx``, default 0) is
      subtracted, the series is thinned by ``skip_every`` (when set and not
      negative) and cropped to ``crop_start``/``crop_stop`` snapped to the
      run's axis values.

    Returns one row per kept spectrum, with its run's ``grid`` of bins and its
    ``cells``.
    """
    c = F.col
    runs = _runs(spark, tables_dir).withColumn("kind", F.lower(F.trim("kind")))
    files = load(spark, tables_dir, "spectrum_files")
    settings = _settings(spark, tables_dir)
    time_ids = runs.filter(c("kind") == "time").select("run_id")
    series = C.combine_series(files.join(time_ids, "run_id", "left_anti"))
    timed = C.combine_time_resolved(files.join(time_ids, "run_id", "left_semi"))
    numbered = materialize(series.files.unionByName(timed.files.drop("file_time")))
    grids = materialize(series.grids.unionByName(timed.grids))
    spectra = numbered.select("run_id", "spectrum_idx", "label")

    cv = ST.latest(settings, "cv").select("run_id", *[c(x).alias("cv_" + x) for x in (
        "t_eq", "e_begin", "e_vertex1", "e_vertex2", "scan_rate", "n_scans")])
    lv = ST.latest(settings, "lv").select("run_id", *[c(x).alias("lv_" + x) for x in (
        "t_eq", "e_begin", "e_end", "scan_rate")])
    s = (with_counts(spectra)
         .join(runs.select("run_id", "kind", "ref_s", "skip_every"), "run_id", "left")
         .join(cv, "run_id", "left").join(lv, "run_id", "left"))
    i, n = c("spectrum_idx"), c("n_spectra")
    s = with_cv_potential(s, "_cv", e_begin="cv_e_begin", e_vertex1="cv_e_vertex1", e_vertex2="cv_e_vertex2",
                          scan_rate="cv_scan_rate", t_eq="cv_t_eq", n_scans="cv_n_scans")
    s = with_lv_potential(s, "_lv", e_begin="lv_e_begin", e_end="lv_e_end", scan_rate="lv_scan_rate",
                          t_eq="lv_t_eq")
    cv_v, lv_v = c("_cv"), c("_lv")
    use_cv = (c("kind") == "cv") & c("cv_e_begin").isNotNull()
    use_lv = (c("kind") == "lv") & c("lv_e_begin").isNotNull()
    shift = (c("kind") == "time") & c("ref_s").isNotNull() & c("label").rlike(TRAILING_NUMBER_PATTERN)
    # The raw value gets its own projection: the formatter reads it several
    # times and must not inline the sweep arithmetic into each read.
    s = s.withColumn("_v", F.when(use_cv, cv_v).when(use_lv, lv_v)
                     .when(shift, parse_trailing_number(c("label")) - c("ref_s")))
    number = (F.when(use_cv | use_lv, format_fixed(c("_v"), 4)).when(shift, format_fixed(c("_v"), 3)))
    s = s.withColumn("_num", number)
    label = (F.when(use_cv | use_lv, F.concat(c("_num"), F.lit(" V")))
             .when(shift, F.concat(c("_num"), F.lit("s"))).otherwise(c("label")))
    axis = (F.when(c("_num").isNotNull(), label_value(c("_num")))
            .when(c("kind") == "time", parse_trailing_number(c("label")))
            .otherwise(parse_first_number(c("label"))))
    s = s.select("run_id", "kind", "spectrum_idx", "n_spectra", "skip_every",
                 label.alias("label"), axis.alias("axis_value"))

    skip = c("skip_every").cast("bigint")
    keep = (skip.isNull() | (skip < 0) | (F.pmod(i, F.greatest(skip, F.lit(0)) + 1) == 0) | (i == n - 1))
    thinned = s.filter(keep).drop("skip_every", "n_spectra")
    kept = materialize(crop_spectra(thinned, runs))

    chosen = numbered.select("run_id", "spectrum_idx", "source_file", "bins").join(
        kept.select("run_id", "spectrum_idx", "kind", "label", "axis_value"), ["run_id", "spectrum_idx"])
    return corrected_cells(chosen, run_backgrounds(numbered, grids, runs))


def write_processed_runs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write :func:`process_all_runs` as one wide CSV per run and as Parquet."""
    aligned = materialize(processed_spectra(spark, tables_dir))
    sinks.write_lines(sinks.aligned_lines(aligned), f"{out_dir}/matrices", ["run_id"])
    sinks.write_parquet(explode_cells(aligned).drop("file_id"), f"{out_dir}/points", ["run_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

SWEEP_SETTINGS_VALIDATION_SQL = r"""
WITH s AS (SELECT DISTINCT * FROM sweep_settings),
n AS (SELECT *, lower(trim(sweep)) AS sw FROM s)
SELECT setting_id, run_id, sw AS sweep,
  CASE WHEN sw = 'cv' THEN coalesce(t_eq IS NOT NULL AND e_begin IS NOT NULL AND e_vertex1 IS NOT NULL
        AND e_vertex2 IS NOT NULL AND scan_rate IS NOT NULL AND n_scans IS NOT NULL AND scan_rate > 0
        AND t_eq >= 0 AND n_scans >= 1 AND e_begin BETWEEN least(e_vertex1, e_vertex2) AND greatest(e_vertex1, e_vertex2)
        AND NOT (e_begin = e_vertex1 AND e_vertex1 = e_vertex2), false)
       WHEN sw = 'lv' THEN coalesce(t_eq IS NOT NULL AND e_begin IS NOT NULL AND e_end IS NOT NULL
        AND scan_rate IS NOT NULL AND scan_rate > 0 AND t_eq >= 0 AND e_begin <> e_end, false)
       ELSE false END AS is_valid
FROM n
"""

CURRENT_SWEEP_SETTINGS_SQL = r"""
WITH v AS (""" + SWEEP_SETTINGS_VALIDATION_SQL + r"""),
s AS (SELECT DISTINCT x.*, lower(trim(x.sweep)) AS sw FROM sweep_settings x),
j AS (SELECT s.* FROM s JOIN (SELECT DISTINCT setting_id, is_valid FROM v) v USING (setting_id)
      WHERE v.is_valid AND s.sw IN ('cv', 'lv'))
SELECT run_id, sw AS sweep, setting_id, entered_at, t_eq, e_begin, e_vertex1, e_vertex2, e_end, scan_rate, n_scans
FROM j QUALIFY row_number() OVER (PARTITION BY run_id, sw ORDER BY entered_at DESC, setting_id DESC) = 1
"""

RUN_CATALOG_SQL = r"""
SELECT r.run_id, lower(trim(r.kind)) AS kind,
  coalesce(f.n_file_rows, 0) AS n_file_rows, coalesce(f.n_files, 0) AS n_files,
  coalesce(f.n_current_csv, 0) AS n_current_csv, coalesce(m.n, 0) AS n_matrices,
  coalesce(i.n, 0) AS n_instrument_files, f.last_upload
FROM runs r
LEFT JOIN (SELECT run_id, count(*) AS n_file_rows, count(DISTINCT file_id) AS n_files,
             count(DISTINCT CASE WHEN lower(file_name) LIKE '%.csv' THEN file_name END) AS n_current_csv,
             max(uploaded_at) AS last_upload FROM spectrum_files GROUP BY run_id) f USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM matrices GROUP BY run_id) m USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS n FROM instrument_files GROUP BY run_id) i USING (run_id)
"""

DELIVERY_DUPLICATES_SQL = r"""
WITH f AS (SELECT run_id, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM spectrum_files x WHERE x.run_id = s.run_id)) AS repeated_file_rows
           FROM spectrum_files s GROUP BY run_id),
nm AS (SELECT run_id, count(*) AS reuploaded_names FROM (
         SELECT run_id, file_name FROM spectrum_files GROUP BY run_id, file_name HAVING count(DISTINCT file_id) >= 2)
       GROUP BY run_id),
st AS (SELECT run_id, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sweep_settings x WHERE x.run_id = s.run_id)) AS repeated_setting_rows
       FROM sweep_settings s GROUP BY run_id),
k AS (SELECT run_id FROM spectrum_files UNION SELECT run_id FROM sweep_settings)
SELECT k.run_id, coalesce(f.repeated_file_rows, 0) AS repeated_file_rows,
  coalesce(nm.reuploaded_names, 0) AS reuploaded_names, coalesce(st.repeated_setting_rows, 0) AS repeated_setting_rows
FROM k LEFT JOIN f USING (run_id) LEFT JOIN nm USING (run_id) LEFT JOIN st USING (run_id)
WHERE coalesce(f.repeated_file_rows, 0) <> 0 OR coalesce(nm.reuploaded_names, 0) <> 0
   OR coalesce(st.repeated_setting_rows, 0) <> 0
"""


# ---------------------------------------------------------------- settings and series writers

SETTINGS_BUCKETS = 16


def merge_current_settings(spark: SparkSession, tables_dir: str, settings_dir: str) -> None:
    """Merge the current valid settings into a table keyed by run and sweep.

    Stored rows and new entries are merged with the same latest-valid rule,
    so older entries are replaced and replays change nothing.  The table is
    partitioned by a hash bucket of the run; only touched buckets are
    rewritten, after a checkpoint because they are read from the same folder.
    """
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(SETTINGS_BUCKETS)).cast("int")
    new = ST.current(_settings(spark, tables_dir)).withColumn("bucket", bucket)
    old = read_if_exists(spark, settings_dir)
    if old is not None:
        touched = old.select(*new.columns).join(new.select("bucket").distinct(), "bucket", "left_semi")
        new = ST.latest(touched.unionByName(new).drop("bucket")).select(*ST.SETTING_COLUMNS) \
            .withColumn("bucket", bucket).checkpoint(eager=True)
    sinks.replace_partitions(new, settings_dir, ["bucket"])


def quarantine_invalid_settings(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write every invalid setting entry, as entered, with its ``setting_id``."""
    flags = ST.validate(_settings(spark, tables_dir)).filter(~F.col("is_valid")).select("setting_id")
    bad = _settings(spark, tables_dir).dropDuplicates(["setting_id"]).join(flags, "setting_id", "left_semi")
    sinks.write_parquet(bad, out_dir)


def write_series_cv_matrices(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write :func:`series_to_cv_matrix` as one wide CSV per series file (``file_id=<id>/``)."""
    pts = series_to_cv_matrix(spark, tables_dir)
    labels = pts.select("file_id", "spectrum_idx", "label").distinct()
    sinks.write_lines(sinks.wide_lines(pts, labels, ["file_id"]), out_dir, ["file_id"])
