"""Combine a run folder's spectrum files into one aligned series.

``combine_series`` orders the files naturally by name; ``combine_time_resolved``
keeps only time-stamped files, labels each with its time to two decimals and
orders by time.  Both return the long aligned points and a table of the files
and runs they leave out, with a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.spectrum_files import current_files, first_data_line, parsed_files
from .align import aligned_cells, explode_cells, file_bins, run_grids
from .order import natural_order, time_order, with_file_time

REJECT_COLUMNS = ("run_id", "file_id", "file_name", "reason")


class Combined(NamedTuple):
    """Result of a combine.

    ``files`` has one numbered row per file with points, with its own ``bins``;
    ``grids`` one row per run that can be combined, with all its bins.  Jobs that keep, relabel or
    correct spectra work on these and align last.  ``rejects`` lists the files
    and runs left out.
    """
    files: DataFrame
    grids: DataFrame
    rejects: DataFrame

    @property
    def spectra(self) -> DataFrame:
        """The numbered files of all runs in ``grids``, without their bins."""
        return self.files.drop("bins").join(self.grids.select("run_id"), "run_id", "left_semi")

    @property
    def aligned(self) -> DataFrame:
        """One row per file, with a cell for each bin of its run."""
        return aligned_cells(self.files, self.grids)

    @property
    def points(self) -> DataFrame:
        """One row per file and bin of its run."""
        return explode_cells(self.aligned)


def _reject(df: DataFrame, reason) -> DataFrame:
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return df.select("run_id", "file_id", "file_name", reason.alias("reason"))


def _run_rejects(grids: DataFrame, spectra: DataFrame, reason: str) -> DataFrame:
    bad = grids.filter(F.col("run_has_conflict")).select("run_id")
    return spectra.join(bad, "run_id", "left_semi").select(
        "run_id", "file_id", "file_name", F.lit(reason).alias("reason"))


def combine_series(files: DataFrame, mode: str = "float", on_duplicate: str = "error"):
    """Align every run's current ``*.csv`` files in natural file-name order.

    The result's ``points`` have one row per spectrum and per bin present in its
    run: ``run_id, spectrum_idx, source_file, file_id, label, row_key, wavenumber,
    intensity``; the label is the file name.  With ``on_duplicate="error"`` a
    run where a file has two points in one bin is left out and reported.
    """
    return combine_parsed(parsed_files(current_files(files)), mode, on_duplicate)


def combine_parsed(parsed: DataFrame, mode: str = "float", on_duplicate: str = "error"):
    """As :func:`combine_series`, for files of any format.

    ``parsed`` has ``run_id, file_id, file_name`` and ``parsed.points``, an array of
    ``(line_no, wavenumber, intensity)``; ``parsed`` is NULL for unreadable files.
    """
    # Parse once: the compact per-file bins feed the grid, the numbering,
    # the rejects and the alignment.
    binned = materialize(file_bins(parsed, mode, on_duplicate).select(
        "run_id", "file_id", "file_name", "bins", "has_conflict"))
    usable = binned.filter(F.size("bins") > 0)
    grids = run_grids(usable)
    rejects = _reject(binned.filter(F.col("bins").isNull()), "unreadable").unionByName(
        _reject(binned.filter(F.size("bins") == 0), "no points"))
    if on_duplicate == "error":
        rejects = rejects.unionByName(_run_rejects(grids, usable, "shared bin in run"))
        grids = grids.filter(~F.col("run_has_conflict"))
    # Rank the narrow keys only, then attach the ranks to the per-file bins.
    ranks = natural_order(usable.select("run_id", "file_id", "file_name"))
    numbered = usable.select("run_id", "file_id", "file_name", "bins").join(ranks, ["run_id", "file_id", "file_name"])
    named = numbered.withColumn("label", F.col("file_name")).withColumnRenamed("file_name", "source_file")
    return Combined(named, grids.select("run_id", "grid"), rejects)


def _time_drop_reason(first_line: Column) -> Column:
    """Why a time-resolved combine drops a file, given its first data line; NULL if it doesn't.

    Reasons, first that applies: ``static`` (name contains it, any case),
    ``no time`` (no ``t =`` time in the stem), ``unreadable`` (NULL content
    or no line besides blanks and a header), ``too few columns`` /
    ``too many columns`` (the first data line does not split into two
    comma fields).
    """
    n_fields = F.size(F.split(first_line, ","))
    return (F.when(F.lower("file_name").contains("static"), F.lit("static"))
            .when(F.col("file_time").isNull(), F.lit("no time"))
            .when(F.coalesce(first_line, F.lit("")) == "", F.lit("unreadable"))
            .when(n_fields < 2, F.lit("too few columns"))
            .when(n_fields > 2, F.lit("too many columns")))


def time_resolved_files(files: DataFrame) -> DataFrame:
    """Current ``*.csv`` files with parse results, time and drop reason."""
    parsed = with_file_time(parsed_files(current_files(files)))
    return parsed.withColumn("reason", _time_drop_reason(F.col("parsed.first_data_line")))


def time_file_rejects(files: DataFrame) -> DataFrame:
    """Files a time-resolved combine drops, with the first reason that applies.

    Each text is cut to its first data line before the current files are picked.
    """
    current = with_file_time(current_files(files.withColumn("content", first_data_line(F.col("content")))))
    return _reject(current.withColumn("reason", _time_drop_reason(F.col("content"))).filter(
        F.col("reason").isNotNull()), F.col("reason"))


def combine_time_resolved(files: DataFrame, mode: str = "float", on_duplicate: str = "error"):
    """Align time-stamped files, labelled and ordered by their time.

    Spectra and points carry ``label`` (time to two decimals, no unit) and ``file_time``.  Files whose rounded times collide
    are all kept, ordered by raw time.
    """
    tr = materialize(file_bins(time_resolved_files(files), mode, on_duplicate).select(
        "run_id", "file_id", "file_name", "file_time", "label", "time_value", "reason", "bins", "has_conflict"))
    rejects = _reject(tr.filter(F.col("reason").isNotNull()), F.col("reason"))
    kept = tr.filter(F.col("reason").isNull())
    grids = run_grids(kept)
    if on_duplicate == "error":
        rejects = rejects.unionByName(_run_rejects(grids, kept, "shared bin in run"))
        grids = grids.filter(~F.col("run_has_conflict"))
    keys = ["run_id", "file_id", "file_name", "file_time", "label", "time_value"]
    ranks = time_order(kept.select(*keys))
    numbered = kept.select(*keys, "bins").join(ranks, keys).drop("time_value")
    return Combined(numbered.withColumnRenamed("file_name", "source_file"), grids.select("run_id", "grid"), rejects)
