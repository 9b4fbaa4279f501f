"""Potentiostat settings typed by hand: validation and the current entry per run.

Entries arrive late and twice.  The current setting of a run is the valid
entry with the latest ``entered_at`` (ties to the larger ``setting_id``), a
max-by aggregate that is order independent, so replaying or reordering the
entries never changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sweep import cv_valid, lv_valid

SETTING_COLUMNS = ("run_id", "sweep", "setting_id", "entered_at", "t_eq", "e_begin", "e_vertex1",
                   "e_vertex2", "e_end", "scan_rate", "n_scans")


def normalize_sweep(sweep):
    return F.lower(F.trim(sweep))


def with_validity(settings: DataFrame) -> DataFrame:
    """Add the normalised ``sweep`` and an ``is_valid`` flag to every entry."""
    s = settings.withColumn("sweep", normalize_sweep(F.col("sweep")))
    c = F.col
    valid = (F.when(c("sweep") == "cv", cv_valid(c("t_eq"), c("e_begin"), c("e_vertex1"), c("e_vertex2"),
                                                  c("scan_rate"), c("n_scans")))
             .when(c("sweep") == "lv", lv_valid(c("t_eq"), c("e_begin"), c("e_end"), c("scan_rate")))
             .otherwise(F.lit(False)))
    return s.withColumn("is_valid", valid)


def validate(settings: DataFrame) -> DataFrame:
    """One row per entry: ``setting_id, run_id, sweep, is_valid``.

    Identical copies of an entry share its ``setting_id`` and collapse here.
    """
    v = with_validity(settings).select("setting_id", "run_id", "sweep", "is_valid")
    return v.dropDuplicates(["setting_id"])


def latest(settings: DataFrame, sweep: str | None = None, valid_only: bool = True) -> DataFrame:
    """Latest entry per (run, sweep), valid entries only unless told otherwise."""
    s = with_validity(settings).filter(F.col("sweep").isin("cv", "lv"))
    if sweep is not None:
        s = s.filter(F.col("sweep") == sweep)
    if valid_only:
        s = s.filter(F.col("is_valid"))
    payload = F.struct(*[F.col(x) for x in SETTING_COLUMNS if x not in ("run_id", "sweep")],
                       F.col("is_valid"))
    w = F.max_by(payload, F.struct("entered_at", "setting_id")).alias("w")
    return s.groupBy("run_id", "sweep").agg(w).select("run_id", "sweep", "w.*")


def current(settings: DataFrame) -> DataFrame:
    """Current valid cyclic and linear setting per run, columns as entered."""
    return latest(settings).select(*SETTING_COLUMNS)
