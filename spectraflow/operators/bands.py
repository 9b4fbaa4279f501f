"""Areas of wavenumber bands over time: which absorptions grow and which fade.

A spectrum's area is integrated inside its own row, segment by segment; only the
areas of whole bands leave it, so the shuffle carries a few numbers per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import indices, let
from ..functions.grammars import parse_file_time
from ..sources.spectrum_files import current_files, parsed_files
from .align import collapse_bins


def curve(points: Column) -> Column:
    """Points by ascending wavenumber (``row_key``), those of equal wavenumber merged to their ``mean`` intensity."""
    whole = F.filter(points, lambda p: p["wavenumber"].isNotNull() & p["intensity"].isNotNull())
    return collapse_bins(F.array_sort(F.transform(whole, lambda p: F.struct(
        p["wavenumber"].alias("row_key"), p["line_no"], p["intensity"]))))


def band_segments(of: Column, width: float) -> Column:
    """Trapezoids between neighbouring points of one band: ``band_start`` and ``area``."""
    start = lambda p: F.floor(p["row_key"] / width) * F.lit(width)

    def segment(ends: Column) -> Column:
        a, b = ends["a"], ends["b"]
        area = (b["row_key"] - a["row_key"]) * (a["mean"] + b["mean"]) / 2
        return F.struct(start(a).alias("band_start"), (start(a) == start(b)).alias("inside"), area.alias("area"))

    ends = lambda i: F.struct(F.get(of, i).alias("a"), F.get(of, i + 1).alias("b"))
    return F.filter(F.transform(indices(F.size(of) - 1), lambda i: let(ends(i), segment)), lambda s: s["inside"])


def time_stamped(files: DataFrame) -> DataFrame:
    """Current ``*.csv`` files with ``file_time`` and ``reason``, NULL for those that belong to a time series."""
    timed = current_files(files).withColumn("file_time", parse_file_time(F.col("file_name")))
    return timed.withColumn("reason", F.when(F.lower("file_name").contains("static"), "static")
                            .when(F.col("file_time").isNull(), "no time"))


def band_areas(files: DataFrame, width: float = 50.0) -> DataFrame:
    """Area of every band of ``width`` in every time-stamped file, and its ``change`` since the run's first one.

    Bands start at multiples of ``width``; those with fewer than two points
    have no area.  The first file is the one with the smallest time (ties:
    smaller ``file_id``) that has the band.
    """
    usable = parsed_files(time_stamped(files).filter(F.col("reason").isNull()))
    segments = usable.select("run_id", "file_id", "file_time", F.explode(let(
        curve(F.col("parsed.points")), lambda c: band_segments(c, width))).alias("s"))
    areas = segments.groupBy("run_id", "file_id", "file_time", "s.band_start").agg(F.sum("s.area").alias("area"))
    first = areas.groupBy("run_id", "band_start").agg(
        F.min_by("area", F.struct("file_time", "file_id")).alias("first_area"))
    return areas.join(first, ["run_id", "band_start"]).select(
        "run_id", "file_id", "file_time", "band_start", "area", (F.col("area") - F.col("first_area")).alias("change"))


def band_area_rejects(files: DataFrame, width: float = 50.0) -> DataFrame:
    """Current files without any band area, and why."""
    stamped = parsed_files(time_stamped(files))
    bands = F.size(let(curve(F.col("parsed.points")), lambda c: band_segments(c, width)))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("content").isNull(), "unreadable")
              .when(bands <= 0, "no band with two points"))
    return stamped.select("run_id", "file_id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())
