"""Potentiostat sweep arithmetic as column expressions.

A spectrum at position ``i`` of ``N`` starts at time ``t``; these functions
give the electrode potential at that time for a cyclic (CV) or linear (LV)
sweep, and the validity rules the labelling jobs need.  The order of
operations is fixed because it decides the last bit of every label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import python_mod


def _ddiv(a: Column, b: Column) -> Column:
    """Double division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(a, b)


def start_inside(e_begin: Column, e_vertex1: Column, e_vertex2: Column) -> Column:
    """Whether the start potential lies between the vertices, inclusive; NULL
    when any of the three is NULL (``least`` and ``greatest`` skip NULLs)."""
    inside = (e_begin >= F.least(e_vertex1, e_vertex2)) & (e_begin <= F.greatest(e_vertex1, e_vertex2))
    return F.when(e_begin.isNotNull() & e_vertex1.isNotNull() & e_vertex2.isNotNull(), inside)


def cv_valid(t_eq: Column, e_begin: Column, e_vertex1: Column, e_vertex2: Column,
             scan_rate: Column, n_scans: Column) -> Column:
    """Rules a cyclic setting must meet before it can label spectra."""
    present = (t_eq.isNotNull() & e_begin.isNotNull() & e_vertex1.isNotNull()
               & e_vertex2.isNotNull() & scan_rate.isNotNull() & n_scans.isNotNull())
    rules = ((scan_rate > 0) & (t_eq >= 0) & (n_scans >= 1)
             & start_inside(e_begin, e_vertex1, e_vertex2)
             & ~((e_begin == e_vertex1) & (e_vertex1 == e_vertex2)))
    return F.coalesce(present & rules, F.lit(False))


def lv_valid(t_eq: Column, e_begin: Column, e_end: Column, scan_rate: Column) -> Column:
    """Rules a linear setting must meet before it can label spectra."""
    present = t_eq.isNotNull() & e_begin.isNotNull() & e_end.isNotNull() & scan_rate.isNotNull()
    rules = (scan_rate > 0) & (t_eq >= 0) & (e_begin != e_end)
    return F.coalesce(present & rules, F.lit(False))


def with_cv_potential(df, out_col: str, i: str = "spectrum_idx", n: str = "n_spectra",
                      e_begin: str = "e_begin", e_vertex1: str = "e_vertex1", e_vertex2: str = "e_vertex2",
                      scan_rate: str = "scan_rate", t_eq: str = "t_eq", n_scans: str = "n_scans",
                      third_leg: str = "mirror", time: str | None = None):
    """Add ``out_col``: the potential of a cyclic sweep at the start of spectrum ``i`` of ``n``,
    or at the seconds in column ``time`` when that is given.

    ``third_leg="mirror"`` gives the return leg the duration of the first leg
    (zero when the sweep ends at the second vertex), which is how the
    labelling tool times a cycle.  ``"constant_rate"`` runs the return leg
    at the scan rate over its true distance.

    Leg durations, cycle time, start time and time in cycle are projected
    as their own columns first.  Each is read several times, so Catalyst
    keeps them as separate projections and the generated code stays small.
    """
    c = F.col
    eb, e1, e2, r, h = c(e_begin), c(e_vertex1), c(e_vertex2), c(scan_rate), c(t_eq)
    df = df.withColumn("_d1", _ddiv(F.abs(e1 - eb), r)).withColumn("_d2", _ddiv(F.abs(e2 - e1), r))
    if third_leg == "mirror":
        df = df.withColumn("_d3", F.when(eb == e2, F.lit(0.0)).otherwise(c("_d1")))
    elif third_leg == "constant_rate":
        df = df.withColumn("_d3", _ddiv(F.abs(eb - e2), r))
    else:
        raise ValueError(f"third_leg must be 'mirror' or 'constant_rate', not {third_leg!r}")
    df = df.withColumn("_cyc", c("_d1") + c("_d2") + c("_d3"))
    df = df.withColumn("_t", c(time) if time else c(i).cast("double") * _ddiv(
        h + c(n_scans).cast("double") * c("_cyc"), c(n).cast("double")))
    df = df.withColumn("_u", python_mod(c("_t") - h, c("_cyc")))
    d1, d2, d3, u, t = c("_d1"), c("_d2"), c("_d3"), c("_u"), c("_t")
    pot = (F.when(t < h, eb)
           .when(u < d1, eb + (e1 - eb) * _ddiv(u, d1))
           .when(u < d1 + d2, e1 + (e2 - e1) * _ddiv(u - d1, d2))
           .otherwise(e2 + (eb - e2) * _ddiv(u - d1 - d2, d3)))
    return df.withColumn(out_col, pot).drop("_d1", "_d2", "_d3", "_cyc", "_t", "_u")


def with_lv_potential(df, out_col: str, i: str = "spectrum_idx", n: str = "n_spectra",
                      e_begin: str = "e_begin", e_end: str = "e_end", scan_rate: str = "scan_rate",
                      t_eq: str = "t_eq"):
    """Add ``out_col``: the potential of a linear sweep, a hold at ``e_begin`` and then a ramp at the
    scan rate towards ``e_end``, never past it."""
    c = F.col
    eb, ee, r, h = c(e_begin), c(e_end), c(scan_rate), c(t_eq)
    df = df.withColumn("_t", c(i).cast("double") * _ddiv(h + _ddiv(F.abs(ee - eb), r), c(n).cast("double")))
    tr = c("_t") - h
    pot = (F.when(c("_t") < h, eb).when(ee > eb, F.least(ee, eb + r * tr))
           .otherwise(F.greatest(ee, eb - r * tr)))
    return df.withColumn(out_col, pot).drop("_t")
