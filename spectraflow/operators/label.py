"""Label spectra with a time or sweep potential, and shift time labels.

The operators take a *spectra* table with ``run_id``, ``spectrum_idx`` (the
0-based position ``i``) and ``n_spectra`` (``N``) plus any key columns, and a
parameter table keyed by ``run_id``.  Only the small spectra table is
touched; cells follow by position when a matrix is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.grammars import TRAILING_NUMBER_PATTERN, parse_trailing_number
from ..functions.numeric import format_fixed, label_value
from ..functions.sweep import with_cv_potential, with_lv_potential


def _labelled(df: DataFrame, value, decimals: int, suffix: str) -> DataFrame:
    text = format_fixed(value, decimals)
    return (df.withColumn("label", F.concat(text, F.lit(suffix)))
            .withColumn("axis_value", label_value(text)))


def label_cv(spectra: DataFrame, cv_settings: DataFrame, third_leg: str = "mirror") -> DataFrame:
    """Label each spectrum with the cyclic-sweep potential at its start time,
    four decimals and `` V`` (for example ``0.2500 V``)."""
    joined = spectra.join(cv_settings.select("run_id", "t_eq", "e_begin", "e_vertex1", "e_vertex2",
                                             "scan_rate", "n_scans"), "run_id")
    out = _labelled(with_cv_potential(joined, "potential", third_leg=third_leg), F.col("potential"), 4, " V")
    return out.drop("t_eq", "e_begin", "e_vertex1", "e_vertex2", "scan_rate", "n_scans", "potential")


def label_lv(spectra: DataFrame, lv_settings: DataFrame) -> DataFrame:
    """Label each spectrum with the linear-sweep potential at its start time."""
    joined = spectra.join(lv_settings.select("run_id", "t_eq", "e_begin", "e_end", "scan_rate"), "run_id")
    out = _labelled(with_lv_potential(joined, "potential"), F.col("potential"), 4, " V")
    return out.drop("t_eq", "e_begin", "e_end", "scan_rate", "potential")


def label_time(spectra: DataFrame, runs: DataFrame, anchor: str = "mid") -> DataFrame:
    """Split each run's ``total_s`` evenly over its spectra.

    ``anchor="mid"`` labels interval midpoints to three decimals
    (``0.125s``); ``anchor="start"`` labels interval starts to two.  Runs
    without a positive duration give no rows.
    """
    joined = spectra.join(runs.filter(F.col("total_s") > 0).select("run_id", "total_s"), "run_id")
    dt = F.col("total_s") / F.col("n_spectra").cast("double")
    i = F.col("spectrum_idx").cast("double")
    if anchor == "mid":
        value, decimals = (i + F.lit(0.5)) * dt, 3
    elif anchor == "start":
        value, decimals = i * dt, 2
    else:
        raise ValueError("anchor must be 'mid' or 'start'")
    return _labelled(joined.withColumn("_t", value), F.col("_t"), decimals, "s").drop("_t", "total_s")


def shift_time_labels(spectra: DataFrame, runs: DataFrame) -> DataFrame:
    """Subtract each run's ``ref_s`` from every label ending in a number.

    Matching labels become ``value - ref`` to three decimals followed by
    ``s``; other labels stay as they are.  Runs without ``ref_s`` give no rows.
    """
    joined = spectra.join(runs.filter(F.col("ref_s").isNotNull()).select("run_id", "ref_s"), "run_id")
    shifted = F.concat(format_fixed(parse_trailing_number(F.col("old_label")) - F.col("ref_s"), 3), F.lit("s"))
    return (joined.withColumnRenamed("label", "old_label")
            .withColumn("label", F.when(F.col("old_label").rlike(TRAILING_NUMBER_PATTERN), shifted)
                        .otherwise(F.col("old_label")))
            .drop("ref_s"))
