"""Choose spectra: linear and CV-aware thinning, vertex and grid matching,
bound snapping and cropping.

Matrix-level decisions read only the labels, which sit in one header row per
matrix, so most of the work is in-row array arithmetic.  The potential grid
match is a band join turned into an equi-join: each label computes the few
grid points it can reach and joins on ``(matrix_id, k)``, so no group ever
compares all labels with all targets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import first_where, let
from ..functions.grammars import parse_first_number, parse_potential
from ..functions.numeric import round_half_even


def _positions(n: Column) -> Column:
    """``[0, 1, ..., n-1]``, empty when ``n`` is 0."""
    return F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n.cast("bigint") - 1)) \
        .otherwise(F.array().cast("array<bigint>"))


def with_values(headers: DataFrame, parser=parse_potential, col: str = "values") -> DataFrame:
    """Add the parsed number of every label (NULL where unmatched), by position."""
    return headers.withColumn(col, F.transform(F.col("labels"), parser))


def value_stats(headers: DataFrame, parser=parse_potential) -> DataFrame:
    """Count, minimum, maximum and suggested step of the parsed label values.

    ``step = round((max - min) / (count - 1), 4)``; NULL when fewer than two
    values.  In-row on the header, so no shuffle.  All statistics come from
    one let-bound struct, so a filter that Catalyst pushes below this
    projection still parses each label once.
    """
    def from_values(vals):
        def from_present(present):
            n = F.size(present).cast("bigint")
            lo, hi = F.array_min(present), F.array_max(present)
            raw = F.try_divide(hi - lo, (n - 1).cast("double"))
            return F.struct(vals.alias("values"), n.alias("n_values"), lo.alias("v_min"), hi.alias("v_max"),
                            F.when(n >= 2, round_half_even(raw, 4)).alias("step"))
        return let(F.filter(vals, lambda v: v.isNotNull()), from_present)

    st = let(F.transform(F.col("labels"), parser), from_values)
    h = headers.withColumn("_st", st)
    return h.select(*[c for c in headers.columns], "_st.values", "_st.n_values", "_st.v_min", "_st.v_max",
                    "_st.step")


def thin_linear(spectra: DataFrame, skip: Column) -> DataFrame:
    """Keep position 0, every ``(skip+1)``-th after it and the last, once each.

    ``skip`` may be a literal or a column (per run); rows with NULL or
    negative skip are dropped.
    """
    i, n = F.col("spectrum_idx"), F.col("n_spectra")
    s = skip.cast("bigint")
    keep = (s >= 0) & ((F.pmod(i, s + 1) == 0) | (i == n - 1))
    return spectra.filter(F.coalesce(keep, F.lit(False)))


def _first_last(values: Column, n: Column, lo: Column, hi: Column) -> Column:
    """Smallest and largest position whose value lies in ``[lo, hi]``."""
    def scan(b: Column) -> Column:
        v, low, high = b["v"], b["lo"], b["hi"]
        hits = F.filter(_positions(b["n"]), lambda i: (F.get(v, i.cast("int")) >= low)
                        & (F.get(v, i.cast("int")) <= high))
        return F.struct(F.array_min(hits).alias("first_idx"), F.array_max(hits).alias("last_idx"))
    return let(F.struct(values.alias("v"), n.alias("n"), lo.alias("lo"), hi.alias("hi")), scan)


def match_vertices(stats: DataFrame, cv_settings: DataFrame, tol_pos: Column | None = None,
                   tol_neg: Column | None = None) -> DataFrame:
    """First and last position whose potential lies within tolerance of the
    start potential and of each vertex.

    ``stats`` comes from :func:`value_stats`; tolerances default to its step.
    Returns ``matrix_id, target_name, target, first_idx, last_idx`` for
    targets with at least one match.
    """
    j = stats.join(cv_settings.select("run_id", "e_begin", "e_vertex1", "e_vertex2"), "run_id")
    tp = F.col("step") if tol_pos is None else tol_pos
    tn = F.col("step") if tol_neg is None else tol_neg
    targets = F.array(*[F.struct(F.lit(name).alias("target_name"), F.col(name).alias("target"))
                        for name in ("e_begin", "e_vertex1", "e_vertex2")])
    ex = j.select("matrix_id", "values", "n_spectra", tp.alias("_tp"), tn.alias("_tn"),
                  F.explode(targets).alias("t"))
    m = _first_last(F.col("values"), F.col("n_spectra"), F.col("t.target") - F.col("_tn"),
                    F.col("t.target") + F.col("_tp"))
    return ex.select("matrix_id", F.col("t.target_name").alias("target_name"),
                     F.col("t.target").alias("target"), m.alias("m")) \
        .filter(F.col("m.first_idx").isNotNull()) \
        .select("matrix_id", "target_name", "target", "m.first_idx", "m.last_idx")


def match_grid(stats: DataFrame, tol_pos: Column | None = None, tol_neg: Column | None = None,
               least_values: int = 2) -> DataFrame:
    """First and last position near each point of a uniform potential grid.

    Grid points are ``g_k = vmin + k*((vmin+step)-vmin)`` for ``k`` below
    ``ceil((vmax + step/2 - vmin)/step)``, as an evenly spaced range over
    ``[vmin, vmax + step/2)`` produces them.  A label reaches only the grid
    points within its tolerance, so each label emits a handful of
    candidates and the match is an equi-join on ``(matrix_id, k)``.
    """
    c = F.col
    tp = c("step") if tol_pos is None else tol_pos
    tn = c("step") if tol_neg is None else tol_neg
    s = stats.filter((c("n_values") >= least_values) & (c("step") > 0)).select(
        "matrix_id", "values", "v_min", "v_max", "step", tp.alias("_tp"), tn.alias("_tn"))
    s = (s.withColumn("_d", (c("v_min") + c("step")) - c("v_min"))
         .withColumn("_K", F.ceil(((c("v_max") + c("step") / 2) - c("v_min")) / c("step")).cast("bigint")))
    lab = s.select("matrix_id", "v_min", "_d", "_K", "_tp", "_tn",
                   F.posexplode("values").alias("spectrum_idx", "v")).filter(c("v").isNotNull())
    lo = F.greatest(F.lit(0).cast("bigint"), F.floor((c("v") - c("_tp") - c("v_min")) / c("_d")).cast("bigint") - 1)
    hi = F.least(c("_K") - 1, F.ceil((c("v") + c("_tn") - c("v_min")) / c("_d")).cast("bigint") + 1)
    cand = lab.filter(lo <= hi).select("matrix_id", "spectrum_idx", "v", "v_min", "_d", "_tp", "_tn",
                                       F.explode(F.sequence(lo, hi)).alias("k"))
    g = c("v_min") + c("k").cast("double") * c("_d")
    hit = cand.withColumn("target", g).filter((c("target") - c("_tn") <= c("v")) & (c("v") <= c("target") + c("_tp")))
    return hit.groupBy("matrix_id", "k").agg(
        F.first("target").alias("target"),
        F.min("spectrum_idx").cast("bigint").alias("first_idx"),
        F.max("spectrum_idx").cast("bigint").alias("last_idx"))


def thin_cv(stats: DataFrame, cv_settings: DataFrame, step: float | None = None,
            tol_pos: float | None = None, tol_neg: float | None = None) -> DataFrame:
    """Positions kept by CV-aware thinning: both ends plus the first and last
    match of the start potential, each vertex and each grid point.

    The grid step and both tolerances default to the suggested step of each
    matrix; explicit values apply to all matrices.  Matrices with an
    unmatched label are left out, and those that suggest no step (fewer than
    two spectra, or equal potentials) unless ``step`` is given.
    Returns ``matrix_id, spectrum_idx``.
    """
    c = F.col
    if step is not None:
        if step <= 0:
            raise ValueError("step must be positive")
        stats = stats.withColumn("step", F.lit(float(step)))
    least = 1 if step is not None else 2
    tp = None if tol_pos is None else F.lit(float(tol_pos))
    tn = None if tol_neg is None else F.lit(float(tol_neg))
    ok = stats.filter((c("n_values") == c("n_spectra")) & (c("n_spectra") >= least) & (c("step") > 0))
    ok = ok.join(cv_settings.select("run_id").distinct(), "run_id", "left_semi")
    ends = ok.select("matrix_id", F.explode(F.array(F.lit(0).cast("bigint"), c("n_spectra") - 1)).alias("spectrum_idx"))
    v = match_vertices(ok, cv_settings, tp, tn)
    g = match_grid(ok, tp, tn, least)
    picks = [ends]
    for m in (v, g):
        picks.append(m.select("matrix_id", F.explode(F.array("first_idx", "last_idx")).alias("spectrum_idx")))
    out = picks[0]
    for p in picks[1:]:
        out = out.unionByName(p)
    return out.distinct()


def thin_cv_rejects(stats: DataFrame, cv_settings: DataFrame, step: float | None = None) -> DataFrame:
    """Matrices CV-aware thinning leaves out, with the reason; a given ``step`` spares those that suggest none."""
    c = F.col
    s = stats.join(cv_settings.select("run_id", F.lit(True).alias("_has")), "run_id", "left")
    reason = (F.when(c("_has").isNull(), F.lit("no cv settings"))
              .when(c("n_values") < c("n_spectra"), F.lit("unmatched label"))
              .when((c("n_spectra") < 2) & F.lit(step is None), F.lit("fewer than two spectra"))
              .when((c("step") == 0) & F.lit(step is None), F.lit("zero step")))
    return s.select("matrix_id", "run_id", reason.alias("reason")).filter(c("reason").isNotNull())


def _nearest_rank(sorted_values: Column, bound: Column) -> Column:
    """First index of the value nearest to ``bound`` (ties to the lower index), found by binary search."""
    def search(b: Column) -> Column:
        sv, target = b["sv"], b["t"]
        above = first_where(sv, lambda v: v >= target)
        least = F.array_min(F.transform(F.array(above - 1, above), lambda i: F.abs(F.get(sv, i) - target)))
        # Values just below the bound may be as near; otherwise the first one from the bound on is the nearest.
        nearest = let(least, lambda d: first_where(sv, lambda v: (v >= target) | (F.abs(v - target) <= d)))
        return nearest.cast("bigint")

    return let(F.struct(sorted_values.alias("sv"), bound.alias("t")), search)


def snap_bounds(headers: DataFrame, runs: DataFrame) -> DataFrame:
    """Snap each run's crop bounds to values present in each matrix's labels.

    Values are the first numbers of the labels, sorted with repeats.  A NULL
    bound means the smallest or largest value; reversed bounds swap.
    Returns ``matrix_id, lo_rank, hi_rank, lo, hi`` plus the sorted values.
    """
    c = F.col
    h = with_values(headers, parse_first_number)
    h = h.withColumn("sorted_values", F.array_sort(F.filter(c("values"), lambda v: v.isNotNull())))
    h = h.filter(F.size("sorted_values") > 0)
    h = h.join(runs.select("run_id", "crop_start", "crop_stop"), "run_id", "left")
    sv = c("sorted_values")
    start = F.coalesce(c("crop_start"), F.get(sv, 0))
    stop = F.coalesce(c("crop_stop"), F.get(sv, F.size(sv) - 1))
    h = h.withColumn("_r0", _nearest_rank(sv, start)).withColumn("_r1", _nearest_rank(sv, stop))
    h = (h.withColumn("lo_rank", F.least("_r0", "_r1")).withColumn("hi_rank", F.greatest("_r0", "_r1"))
         .withColumn("lo", F.get(sv, c("lo_rank").cast("int"))).withColumn("hi", F.get(sv, c("hi_rank").cast("int"))))
    return h.drop("_r0", "_r1", "crop_start", "crop_stop")


def crop_by_value(snapped: DataFrame) -> DataFrame:
    """Positions whose first-number value lies between the snapped bounds."""
    c = F.col
    ex = snapped.select("matrix_id", "run_id", "lo", "hi",
                        F.posexplode(F.arrays_zip(c("labels").alias("label"), c("values").alias("v")))
                        .alias("spectrum_idx", "z"))
    return ex.select("matrix_id", "run_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"),
                     F.col("z.label").alias("label"), F.col("z.v").alias("axis_value"), "lo", "hi") \
        .filter((c("axis_value") >= c("lo")) & (c("axis_value") <= c("hi")))


def crop_by_position(snapped: DataFrame) -> DataFrame:
    """Positions between the snapped ranks of the sorted values, applied to positions in file order."""
    c = F.col
    ex = snapped.select("matrix_id", "run_id", "lo_rank", "hi_rank",
                        F.posexplode("labels").alias("spectrum_idx", "label"))
    return ex.filter((c("spectrum_idx") >= c("lo_rank")) & (c("spectrum_idx") <= c("hi_rank"))).select(
        "matrix_id", "run_id", F.col("spectrum_idx").cast("bigint").alias("spectrum_idx"), "label")


def _first_largest(values: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each column's first largest valid value; NaN is the largest, as in Spark."""
    columns = np.flatnonzero(valid.any(0))
    values, valid = values[:, columns], valid[:, columns]
    rows = np.where(valid, values, -np.inf).argmax(0)
    return np.where(valid[rows, np.arange(len(columns))], rows, valid.argmax(0)), columns


def extreme_cells(wide: DataFrame) -> DataFrame:
    """Wide rows with only those cells that may be the largest or smallest of their spectrum, and NULL for the others.

    Each batch of lines keeps the extremes among its own lines of a matrix, the earliest of equal ones, so
    later steps see two cells of a spectrum for each batch and not one for each line.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            width = np.diff(batch.column("cells").offsets.to_numpy())
            order = np.lexsort((-column("wavenumber"), column("line_no"), width, column("matrix_id")))
            batch, width = batch.take(pa.array(order)), width[order]
            ids, cells = column("matrix_id"), batch.column("cells").flatten()
            values, valid = cells.to_numpy(zero_copy_only=False).astype("f8"), cells.is_valid().to_numpy(zero_copy_only=False)
            offsets, hidden = np.r_[0, np.cumsum(width)], np.ones(len(values), bool)
            bounds = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (width[1:] != width[:-1]), True]) if len(ids) else []
            for start, end in zip(bounds[:-1], bounds[1:]):
                block = slice(offsets[start], offsets[end])
                of, known, out = (x[block].reshape(end - start, width[start]) for x in (values, valid, hidden))
                out[_first_largest(of, known)] = False
                out[_first_largest(-of, known)] = False
            kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, mask=hidden, from_pandas=False))
            some = np.flatnonzero(np.diff(np.r_[0, np.cumsum(~hidden)][offsets]))
            yield batch.set_column(batch.schema.get_field_index("cells"), "cells", kept).take(pa.array(some))

    lines = wide.select("matrix_id", "run_id", "line_no", "wavenumber", "cells")
    return lines.mapInArrow(keep, lines.schema)
