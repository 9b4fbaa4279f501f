"""Writers: ordered text files (CSV lines), wide matrices and Parquet tables.

Text sinks write one folder per group (run, matrix or spectrum) through
``partitionBy`` so that every group's lines land in one file, in order.  All
writers refuse to overwrite an existing path unless told to replace
partitions, because a rerun must never read its own output as input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import let
from ..functions.numeric import bin_wavenumber
from ..functions.text import drop_trailing_cr, raw_fields
from ..operators.ranking import rank_within
from ..session import materialize, read_if_exists


def csv_quote(text: Column) -> Column:
    """Quote a CSV field when it holds a comma, quote or line break."""
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def number_text(x: Column) -> Column:
    """Cell text: all digits of the double as a plain decimal, empty for NULL."""
    return let(x.cast("string"), plain_decimal)


def cells_text(cells: Column) -> Column:
    """Comma-separated cell texts of an array of doubles."""
    return F.array_join(F.transform(cells.cast("array<string>"), plain_decimal), ",", "")


def plain_decimal(text: Column) -> Column:
    """Number text without an exponent, empty for NULL.

    Spark prints small and large values with an exponent, which spectrum
    files don't allow; the digits are moved instead, so none is lost.
    """
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$|[-.]", "")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.when(F.length(digits) > power + 1, F.concat(
        F.substring(digits, F.lit(1), power + 1), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    ).otherwise(F.rpad(digits, power + 1, "0"))
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.coalesce(F.when(~text.contains("E"), text).otherwise(
        F.concat(sign, F.when(power < 0, small).otherwise(large))), F.lit(""))


def write_lines(lines: DataFrame, path: str, group_cols: list[str], mode: str = "errorifexists") -> None:
    """Write ``(group_cols..., line_no, line)`` as one ordered text file per group.

    Rows are clustered by group and sorted by line number inside each task;
    the writer keeps that order, so each file reads back line for line.
    Files end in ``.csv``; lines are written as they are, without quoting.
    Every line ends with a line feed, so the empty last line that a reader
    sees after it isn't written once more.
    """
    ordered = (lines.repartition(*[F.col(c) for c in group_cols])
               .sortWithinPartitions(*group_cols, "line_no")
               .select(*group_cols, "line"))
    (ordered.write.mode(mode).partitionBy(*group_cols)
     .options(sep="\u0001", quote="", emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False,
              ignoreTrailingWhiteSpace=False).csv(path))


def header_lines(labels: DataFrame, group_cols: list[str], axis_name: str) -> DataFrame:
    """Line 0 of each wide matrix: the axis name and the labels in position order, CSV-quoted."""
    head = labels.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("spectrum_idx", "label"))).alias("_l"))
    return head.select(*group_cols, F.lit(0).cast("bigint").alias("line_no"),
                       F.concat_ws(",", F.lit(axis_name),
                                   F.array_join(F.transform("_l", lambda x: csv_quote(F.coalesce(x["label"], F.lit("")))),
                                                ",", "")).alias("line"))


BLOCK = 64  # bins that are transposed together


def aligned_lines(aligned: DataFrame, axis_name: str = "Wavenumber") -> DataFrame:
    """Lines of a wide matrix per run from aligned spectra, one row per spectrum.

    ``aligned`` has ``run_id, spectrum_idx, label``, the run's sorted ``grid``
    of bins and a cell for each of them.  Spectra are cut into blocks of
    ``BLOCK`` bins, gathered by run and block, and turned into lines in-row; so
    the shuffle carries one row per spectrum and block, not one per cell, and
    a line's number follows from its place in the block.
    """
    first = F.sequence(F.lit(0), F.size("grid") - 1, F.lit(BLOCK))
    blocks = aligned.filter(F.size("grid") > 0).select("run_id", "spectrum_idx", "grid", "cells", F.explode(first).alias("start"))
    cut = blocks.select("run_id", "spectrum_idx", "start", F.slice("grid", F.col("start") + 1, BLOCK).alias("keys"),
                        F.slice("cells", F.col("start") + 1, BLOCK).alias("cells"))
    gathered = cut.groupBy("run_id", "start").agg(
        F.first("keys").alias("keys"), F.array_sort(F.collect_list(F.struct("spectrum_idx", "cells"))).alias("spectra"))
    lines = let(F.col("spectra")["cells"], lambda rows: F.transform("keys", lambda key, k: F.concat(
        number_text(bin_wavenumber(key)), F.lit(","), cells_text(F.transform(rows, lambda cells: F.get(cells, k))))))
    body = gathered.select("run_id", "start", F.posexplode(lines).alias("k", "line"))
    return header_lines(aligned, ["run_id"], axis_name).unionByName(body.select(
        "run_id", (F.col("start") + F.col("k") + 1).cast("bigint").alias("line_no"), "line"))


def wide_lines(points: DataFrame, labels: DataFrame, group_cols: list[str], axis_name: str = "Wavenumber") -> DataFrame:
    """Lines of a wide matrix per group from long points.

    ``points`` has ``group_cols, row_key, wavenumber, spectrum_idx,
    intensity``; ``labels`` has ``group_cols, spectrum_idx, label``.  Line 0
    is the axis name and the labels in position order (CSV-quoted); line
    ``k`` is the ``k``-th bin in ascending ``row_key`` with one cell per
    spectrum, empty where missing.
    """
    head = header_lines(labels, group_cols, axis_name)
    rows = points.groupBy(*group_cols, "row_key").agg(
        F.first("wavenumber").alias("wavenumber"),
        F.array_sort(F.collect_list(F.struct("spectrum_idx", "intensity"))).alias("_c"))
    body = rows.select(
        *group_cols, "row_key",
        F.concat(number_text(F.col("wavenumber")), F.lit(","),
                 F.array_join(F.transform("_c", lambda x: number_text(x["intensity"])), ",", "")).alias("line"))
    ranks = rank_within(body.select(*group_cols, "row_key"), group_cols, ["row_key"], "line_no")
    body = body.join(ranks, [*group_cols, "row_key"]).select(
        *group_cols, (F.col("line_no") + 1).alias("line_no"), "line")
    return head.unionByName(body)


def replace_header(lines: DataFrame, new_labels: DataFrame, axis_col: str = "axis_name") -> DataFrame:
    """Matrix lines with line 0 rebuilt from ``new_labels`` and data lines unchanged.

    ``new_labels`` has ``matrix_id, spectrum_idx, label`` for every position.
    """
    head = new_labels.groupBy("matrix_id").agg(
        F.array_sort(F.collect_list(F.struct("spectrum_idx", "label"))).alias("_l"))
    old = lines.filter(F.col("line_no") == 0).select("matrix_id", "run_id",
                                                    F.get(raw_fields(drop_trailing_cr(F.col("line"))), 0).alias("_a"))
    head = head.join(old, "matrix_id").select(
        "matrix_id", "run_id", F.lit(0).alias("line_no"),
        F.concat_ws(",", F.col("_a"), F.array_join(F.transform("_l", lambda x: csv_quote(x["label"])), ",", "")).alias("line"))
    data = lines.filter(F.col("line_no") >= 1).select("matrix_id", "run_id", "line_no", "line")
    return head.unionByName(data.join(head.select("matrix_id"), "matrix_id", "left_semi"))


def select_columns(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """Matrix lines keeping only the columns at the kept positions, in order.

    ``kept`` has ``matrix_id, spectrum_idx``.  The kept positions travel as
    one small array per matrix; each line picks its fields in-row.
    """
    keep = kept.groupBy("matrix_id").agg(F.array_sort(F.collect_set("spectrum_idx")).alias("_k"))
    j = lines.join(keep, "matrix_id")
    return j.select("matrix_id", "run_id", "line_no", pick_fields(F.col("_k")).alias("line"))


def pick_fields(positions: Column) -> Column:
    """``line`` with its first field and the cells at ``positions``; an empty line stays empty."""
    text = drop_trailing_cr(F.col("line"))
    fields = F.when(F.col("line_no") == 0, raw_fields(text)).otherwise(F.split(text, ","))
    picked = let(fields, lambda fs: F.concat_ws(",", F.get(fs, 0), F.array_join(
        F.transform(positions, lambda k: F.coalesce(F.get(fs, (k + 1).cast("int")), F.lit(""))), ",", "")))
    return F.when(text == "", text).otherwise(picked)


def write_parquet(df: DataFrame, path: str, partition_cols: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    w = df.write.mode(mode)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_runs(df: DataFrame, path: str, runs: DataFrame) -> None:
    """Replace the ``run_id`` partitions of all ``runs`` by the rows of ``df``.

    A run that gives no rows any more gets an empty partition, so none of its
    earlier rows stays.  Only such runs, which are rare, pass the driver.
    """
    df = materialize(df)
    replace_partitions(df, path, ["run_id"])
    stored = read_if_exists(df.sparkSession, path)
    emptied = runs.join(df.select("run_id").distinct(), "run_id", "left_anti")
    if stored is not None:
        emptied = emptied.join(stored.select("run_id").distinct(), "run_id", "left_semi")
    for row in emptied.select("run_id").distinct().toLocalIterator():
        df.limit(0).drop("run_id").coalesce(1).write.mode("overwrite").parquet(f"{path}/run_id={row.run_id}")
