"""Align the spectra of a run on a shared 0.1 cm-1 wavenumber grid.

A chain of full outer joins, one per file, would align the files.  Here the
join is replaced by set logic that never shuffles points:

1. each file's points are binned and collapsed per bin inside its own row
   (array expressions, no shuffle);
2. the bins present in a run are gathered in bitmaps of a fixed size, however
   many files or points the run has;
3. every file row is joined to its run's sorted bin list (one row per run)
   and becomes an array with one cell per bin, by merging two sorted arrays
   in-row.

Jobs select, label and correct these rows while they are arrays; only the
result is exploded to one row per spectrum and bin, NULL where a spectrum
lacks a bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import bitmap_values, indices, let
from ..functions.numeric import bin_wavenumber, decimal_bin_key, float_bin_key

ON_DUPLICATE = ("error", "first", "mean")


def bin_key(x: Column, mode: str = "float") -> Column:
    if mode == "float":
        return float_bin_key(x)
    if mode == "decimal":
        return decimal_bin_key(x)
    raise ValueError(f"mode must be 'float' or 'decimal', not {mode!r}")


def binned_points(points: Column, mode: str = "float") -> Column:
    """Array of ``(row_key, line_no, intensity)`` sorted by bin then line.

    Points without a wavenumber have no bin and are left out.
    """
    tagged = F.transform(points, lambda p: F.struct(bin_key(p["wavenumber"], mode).alias("row_key"),
                                                    p["line_no"].alias("line_no"),
                                                    p["intensity"].alias("intensity")))
    return F.array_sort(F.filter(tagged, lambda p: p["row_key"].isNotNull()))


def shared_bins(points: Column, mode: str = "float") -> Column:
    """Bins that hold two or more points, ascending: ``(row_key, n_points)``."""
    keys = F.filter(F.transform(points, lambda p: bin_key(p["wavenumber"], mode)), lambda k: k.isNotNull())

    def repeated(k: Column) -> Column:
        starts = F.filter(indices(F.size(k)), lambda i: (i == 0) | (F.get(k, i - 1) != F.get(k, i)))
        counts = let(starts, lambda st: F.transform(st, lambda s, j: F.struct(
            F.get(k, s).alias("row_key"), (F.coalesce(F.get(st, j + 1), F.size(k)) - s).cast("bigint").alias("n_points"))))
        return F.when(F.size(F.array_distinct(k)) < F.size(k), F.filter(counts, lambda g: g["n_points"] > 1))

    return let(F.sort_array(keys), repeated)


def collapse_bins(sorted_points: Column) -> Column:
    """One entry per bin of a sorted point array: ``(row_key, n_points, first, mean)``.

    ``first`` is the intensity of the earliest line in the bin; ``mean``
    averages the non-NULL intensities (NULL if none).  The array is sorted
    by (row_key, line_no), so group starts are found in one pass and each
    group is read once: linear time in the row.
    """
    def with_sorted(sp: Column) -> Column:
        n = F.size(sp)
        starts = F.filter(indices(n), lambda i: (i == 0) | (F.get(sp, i - 1)["row_key"] != F.get(sp, i)["row_key"]))

        def groups(st: Column) -> Column:
            def group(s: Column, j: Column) -> Column:
                end = F.coalesce(F.get(st, j + 1), n)
                acc = F.aggregate(
                    F.slice(sp, s + 1, end - s), F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("c")),
                    lambda a, x: F.when(x["intensity"].isNull(), a).otherwise(
                        F.struct((a["s"] + x["intensity"]).alias("s"), (a["c"] + 1).alias("c"))))
                head = F.get(sp, s)
                return F.struct(head["row_key"].alias("row_key"),
                                (end - s).cast("bigint").alias("n_points"),
                                head["intensity"].alias("first"),
                                F.when(acc["c"] > 0, acc["s"] / acc["c"]).alias("mean"))
            return F.transform(st, group)

        return let(starts, groups)

    return let(sorted_points, with_sorted)


def file_bins(parsed: DataFrame, mode: str = "float", on_duplicate: str = "error") -> DataFrame:
    """Per file: ``bins`` (row_key, value) sorted by bin and ``has_conflict``.

    ``on_duplicate`` picks the value of a bin holding several points:
    ``error`` keeps the first but flags the file, ``first`` keeps the
    earliest line and ``mean`` averages.
    """
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}")
    df = parsed.withColumn("_groups", collapse_bins(binned_points(F.col("parsed.points"), mode)))
    value = "mean" if on_duplicate == "mean" else "first"
    bins = F.when(F.col("parsed").isNotNull(), F.transform(
        "_groups", lambda g: F.struct(g["row_key"].alias("row_key"), g[value].alias("intensity"))))
    conflict = F.exists("_groups", lambda g: g["n_points"] > 1)
    return df.withColumn("bins", bins).withColumn("has_conflict", conflict) \
        .drop("parsed", "content", "_groups")


def run_grids(files: DataFrame, group_col: str = "run_id") -> DataFrame:
    """Sorted bin keys present in each run (``grid``), and whether any file conflicts.

    Bins are gathered as bits: the buffer of a run takes 4 KB for each range of
    32,768 bins in use, and is merged before and after the shuffle.
    """
    keys = files.select(group_col, "has_conflict", F.explode_outer("bins.row_key").alias("k"))
    ranges = keys.groupBy(group_col, F.bitmap_bucket_number("k").alias("range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("k")).alias("bits"), F.max("has_conflict").alias("conflict"))
    return ranges.groupBy(group_col).agg(
        F.array_sort(F.flatten(F.collect_list(bitmap_values(F.col("range"), F.col("bits"))))).alias("grid"),
        F.max("conflict").alias("run_has_conflict"))


def fill_grid(grid: Column, bins: Column) -> Column:
    """Values of ``bins`` at every key of ``grid`` (both sorted), NULL where absent.

    Both arrays are tagged, merged with one sort and read back: a grid
    entry takes the value of the file entry just before it when that entry
    has the same key.  Linear-logarithmic in the row, with no lookups.
    """
    g = F.transform(grid, lambda k: F.struct(k.alias("k"), F.lit(1).alias("t"),
                                            F.lit(None).cast("double").alias("v")))
    b = F.transform(bins, lambda x: F.struct(x["row_key"].alias("k"), F.lit(0).alias("t"),
                                            x["intensity"].alias("v")))

    def read(m: Column) -> Column:
        def value(j: Column) -> Column:
            prev = F.get(m, j - 1)
            return F.when((j > 0) & (prev["t"] == 0) & (prev["k"] == F.get(m, j)["k"]), prev["v"])
        return F.transform(F.filter(indices(F.size(m)), lambda j: F.get(m, j)["t"] == 1), value)

    return let(F.array_sort(F.concat(g, b)), read)


def aligned_cells(files: DataFrame, grids: DataFrame, group_col: str = "run_id") -> DataFrame:
    """Files with ``cells``, one per key of their run's ``grid``, instead of ``bins``.

    The join is many files to one grid row per run.  Adaptive execution
    broadcasts the grids when they are small and otherwise splits a skewed
    run's partition of files across tasks.
    """
    return files.join(grids, group_col).withColumn("cells", fill_grid(F.col("grid"), F.col("bins"))).drop("bins")


def explode_cells(aligned: DataFrame) -> DataFrame:
    """One row per file and bin, with ``row_key``, ``wavenumber`` and ``intensity``."""
    cells = F.arrays_zip(F.col("grid").alias("row_key"), F.col("cells").alias("intensity"))
    others = [c for c in aligned.columns if c not in ("grid", "cells")]
    return aligned.select(*others, F.inline(cells)).withColumn("wavenumber", bin_wavenumber(F.col("row_key")))
