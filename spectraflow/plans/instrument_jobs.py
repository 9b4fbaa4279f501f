"""Jobs over binary instrument exports (``instrument_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arrays import let
from ..operators import combine as C
from ..operators import label as L
from ..operators.correct import reverse_intensities
from ..sinks import files as sinks
from ..sources import instruments as I
from ..sources.tables import load


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "instrument_files")


def convert_instrument_spectra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First spectrum of every decodable ``.spa`` file as points."""
    pts = I.points(I.spectra_rows(I.decode(_files(spark, tables_dir), kinds=("spa",))))
    return pts.select("file_id", "run_id", "row_key", "wavenumber", "intensity")


def convert_series_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spectrum of every decodable ``.srs`` file, labelled ``Spectrum k``."""
    pts = I.points(I.spectra_rows(I.decode(_files(spark, tables_dir), kinds=("srs",))))
    return pts.select("file_id", "run_id", "spectrum_idx", "label", "row_key", "wavenumber", "intensity")


def instrument_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument files that cannot be decoded, with the reason."""
    return I.header_rejects(_files(spark, tables_dir))


def reversed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded series spectra, intensities reversed unless the run is a rapid scan."""
    spectra = I.spectra_rows(I.decode(_files(spark, tables_dir), kinds=("srs",)))
    runs = load(spark, tables_dir, "runs").select("run_id", "rapid_scan")
    j = spectra.join(runs, "run_id", "left")
    flip = ~F.coalesce(F.col("rapid_scan"), F.lit(False))
    return reverse_intensities(j, flip).drop("rapid_scan")


def reverse_series_intensities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series points with each spectrum's intensities reversed against its axis
    unless the run is marked as a rapid scan."""
    return I.points(reversed_series(spark, tables_dir)).select(
        "file_id", "run_id", "spectrum_idx", "label", "row_key", "wavenumber", "intensity")


def series_matrix_lines(decoded: DataFrame) -> DataFrame:
    """Wide CSV lines of each decoded series file: axis, then one column per spectrum.

    Built in-row per file: line ``j+1`` gathers element ``j`` of every
    spectrum, so no shuffle is needed to pivot.
    """
    ok = decoded.filter(F.col("error").isNull())
    n = F.size("spectra")
    header = F.concat_ws(",", F.lit("Wavenumber"), F.array_join(
        F.transform(F.sequence(F.lit(1), n), lambda k: F.concat(F.lit("Spectrum "), k.cast("string"))), ","))
    body = let(F.col("spectra"), lambda sp: F.transform("axis", lambda a, j: F.concat_ws(
        ",", sinks.number_text(a), F.array_join(F.transform(sp, lambda s: sinks.number_text(F.get(s, j))), ",", ""))))
    all_lines = F.concat(F.array(header), body)
    ex = ok.select("file_id", "run_id", "path", F.posexplode(all_lines).alias("line_no", "line"))
    return ex.select("file_id", "run_id", "path", F.col("line_no").cast("int").alias("line_no"), "line")


def export_series_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of one wide CSV per decoded series file."""
    return series_matrix_lines(I.decode(_files(spark, tables_dir), kinds=("srs",))).select("file_id", "line_no", "line")


def spectrum_csv_lines(decoded: DataFrame, header: str = "Wavenumbers,Absorbance") -> DataFrame:
    """Two-column CSV lines of each decoded single spectrum, header first."""
    ok = decoded.filter(F.col("error").isNull())
    body = let(F.get(F.col("spectra"), 0), lambda first: F.transform("axis", lambda a, j: F.concat(
        sinks.number_text(a), F.lit(","), sinks.number_text(F.get(first, j)))))
    all_lines = F.concat(F.array(F.lit(header)), body)
    ex = ok.select("file_id", "run_id", "path", F.posexplode(all_lines).alias("line_no", "line"))
    return ex.select("file_id", "run_id", "path", F.col("line_no").cast("int").alias("line_no"), "line")


def export_spectrum_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of one two-column CSV per decoded single-spectrum file."""
    return spectrum_csv_lines(I.decode(_files(spark, tables_dir), kinds=("spa",))).select("file_id", "line_no", "line")


def latest_deliveries(files: DataFrame) -> DataFrame:
    """Instrument files without those that a later delivery of the same run and path replaced.

    Replaced files are found on narrow columns and are few, so contents stay where they are.
    """
    newest_first = Window.partitionBy("run_id", "path").orderBy(F.desc("modified_at"), F.desc("file_id"))
    replaced = (files.select("file_id", "run_id", "path", "modified_at")
                .withColumn("place", F.rank().over(newest_first)).filter("place > 1"))
    return files.join(replaced.select("file_id"), "file_id", "left_anti")


def _combined_spectra(spark: SparkSession, tables_dir: str) -> C.Combined:
    files = _files(spark, tables_dir)
    decoded = I.decode(latest_deliveries(files.filter(I.file_kind(F.col("path")) == "spa")), kinds=("spa",))
    points = let(F.get("spectra", 0), lambda first: F.transform("axis", lambda x, j: F.struct(
        j.alias("line_no"), x.alias("wavenumber"), F.get(first, j).alias("intensity"))))
    finite = F.filter(points, lambda p: F.abs(p["wavenumber"]) < float("inf"))
    return C.combine_parsed(decoded.select("run_id", "file_id", F.col("path").alias("file_name"), F.when(
        F.col("error").isNull(), F.struct(finite.alias("points"))).alias("parsed")))


def combine_instrument_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's single-spectrum instrument files aligned on the 0.1 cm-1 grid,
    in natural order of their paths."""
    return _combined_spectra(spark, tables_dir).points.select(
        "run_id", "spectrum_idx", F.col("source_file").alias("path"), "row_key", "wavenumber", "intensity")


def _series_with_background(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded series with their run's settings and ``reason``, NULL when differences can be made."""
    decoded = I.decode(_files(spark, tables_dir), kinds=("srs",))
    runs = load(spark, tables_dir, "runs").select("run_id", "total_s", "rapid_scan", F.coalesce(
        F.col("background_idx"), F.lit(0)).alias("background"))
    b = F.col("background")
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(~F.coalesce(F.col("total_s") > 0, F.lit(False)), F.lit("no positive duration"))
              .when((b < 0) | (b >= F.col("n_spectra")), F.lit("background position out of range")))
    return decoded.join(runs, "run_id", "left").withColumn("reason", reason)


def series_time_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectra of every series file minus the run's background, labelled with their times.

    The background is subtracted inside the file's row, before anything is exploded.
    """
    usable = _series_with_background(spark, tables_dir).filter(F.col("reason").isNull())
    less_background = let(F.get("spectra", F.col("background")), lambda b: F.transform(
        "spectra", lambda s: F.zip_with(s, b, lambda x, y: x - y)))
    flipped = F.when(F.coalesce("rapid_scan", F.lit(False)), F.col("spectra")).otherwise(
        F.transform("spectra", lambda s: F.reverse(s)))
    files = usable.withColumn("spectra", less_background).withColumn("spectra", flipped)
    spectra = L.label_time(I.spectra_rows(files), load(spark, tables_dir, "runs"))
    return I.points(spectra).select("file_id", "run_id", "spectrum_idx", "label", "row_key", "wavenumber", "intensity")


# ---------------------------------------------------------------- writers

def _file_stem(path_col):
    return F.regexp_replace(F.regexp_extract(path_col, r"([^/]*)$", 1), r"\.[^.]*$", "")


def write_spectrum_csvs(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One CSV per decodable ``.spa`` file (below its id and name), rejects beside."""
    decoded = I.decode(_files(spark, tables_dir), kinds=("spa",))
    lines = spectrum_csv_lines(decoded).withColumn("name", _file_stem(F.col("path")))
    sinks.write_lines(lines, f"{out_dir}/spectra", ["file_id", "name"])
    sinks.write_parquet(I.rejects(decoded), f"{out_dir}/rejects")


def write_series_matrices(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One wide CSV per decodable ``.srs`` file, rejects beside."""
    decoded = I.decode(_files(spark, tables_dir), kinds=("srs",))
    lines = series_matrix_lines(decoded).withColumn("name", _file_stem(F.col("path")))
    sinks.write_lines(lines, f"{out_dir}/matrices", ["file_id", "name"])
    sinks.write_parquet(I.rejects(decoded), f"{out_dir}/rejects")


def write_combined_instruments(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One wide CSV per run of :func:`combine_instrument_runs`, files and runs left out beside."""
    combined = _combined_spectra(spark, tables_dir)
    sinks.write_lines(sinks.aligned_lines(combined.aligned), f"{out_dir}/matrices", ["run_id"])
    sinks.write_parquet(combined.rejects, f"{out_dir}/rejects")


def write_series_differences(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """One wide CSV per file of :func:`series_time_differences`, files left out beside."""
    points = series_time_differences(spark, tables_dir)
    labels = points.select("file_id", "spectrum_idx", "label").distinct()
    sinks.write_lines(sinks.wide_lines(points, labels, ["file_id"]), f"{out_dir}/matrices", ["file_id"])
    left_out = _series_with_background(spark, tables_dir).filter(F.col("reason").isNotNull())
    sinks.write_parquet(left_out.select("file_id", "run_id", "path", "reason"), f"{out_dir}/rejects")
