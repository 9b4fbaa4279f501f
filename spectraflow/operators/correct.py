"""Intensity corrections: background subtraction and intensity reversal.

On wide rows (one data line with all its cells) subtraction is an in-row
array expression: every cell minus the background's cell on the same line.
No self-join and no shuffle are needed; only the background position per
matrix travels to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import let


def subtract_background_wide(wide: DataFrame, background_idx: Column, zero_background: bool = False) -> DataFrame:
    """Subtract the cell at ``background_idx`` from every cell of each line.

    ``wide`` has ``cells`` (array of doubles) and ``n_spectra``.  A cell or
    background cell that is NULL gives NULL.  The background itself becomes
    0 where its cell is present; with ``zero_background=True`` it is 0 on
    every line.  Lines whose background position is out of range are
    dropped (callers report them).
    """
    b = background_idx.cast("int")
    out = wide.withColumn("_b", b).filter((F.col("_b") >= 0) & (F.col("_b") < F.col("n_spectra")))

    def with_cells(cells: Column) -> Column:
        def with_pos(pos: Column) -> Column:
            def with_bg(bg: Column) -> Column:
                def sub(c: Column, i: Column) -> Column:
                    diff = c - bg
                    return F.when(i == pos, F.lit(0.0)).otherwise(diff) if zero_background else diff
                return F.transform(cells, sub)
            return let(F.get(cells, pos), with_bg)
        return let(F.col("_b"), with_pos)

    return out.withColumn("cells", let(F.col("cells"), with_cells)).drop("_b")


def first_label_position(labels: Column, label: Column) -> Column:
    """0-based position of the first label equal to ``label``, NULL if absent."""
    pos = F.array_position(labels, label)
    return F.when(pos > 0, pos - 1)


def reverse_intensities(spectra: DataFrame, flip: Column) -> DataFrame:
    """Reverse each spectrum's intensity array against its axis where ``flip``."""
    return spectra.withColumn("intensities", F.when(flip, F.reverse("intensities"))
                              .otherwise(F.col("intensities")))
