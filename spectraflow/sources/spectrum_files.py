"""Two-column spectrum files: folder state, line parsing, points and rejects.

A spectrum file is ``wavenumber,intensity`` text with an optional header
line.  The whole file is one row, so parsing it is a row-local expression:
no shuffle is needed to split lines, classify them or number them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import let
from ..functions.grammars import HEADER_KEYWORDS, has_header_keyword
from ..functions.numeric import is_decimal_or_nan, parse_decimal
from ..functions.text import trim_line

FILE_COLUMNS = ("file_id", "run_id", "folder", "file_name", "content", "uploaded_at")


def is_csv_name(name: Column) -> Column:
    """Names ending in ``.csv`` in any case."""
    return F.lower(name).endswith(".csv")


def current_files(files: DataFrame, csv_only: bool = True) -> DataFrame:
    """Current state of every run folder: one file per name, latest upload wins.

    Identical repeated rows collapse because they carry the same ordering
    key.  Ties on ``uploaded_at`` go to the larger ``file_id``.  The
    aggregation is partial on the map side, and its key (run, name) is fine
    grained, so one busy run does not land in one task.
    """
    if csv_only:
        files = files.filter(is_csv_name(F.col("file_name")))
    cols = [c for c in FILE_COLUMNS if c in files.columns]
    payload = F.struct(*[F.col(c) for c in cols if c not in ("run_id", "file_name")])
    winner = F.max_by(payload, F.struct("uploaded_at", "file_id")).alias("w")
    picked = files.groupBy("run_id", "file_name").agg(winner)
    return picked.select("run_id", "file_name", "w.*").select(*cols)


def first_line(content: Column) -> Column:
    """Text up to the first line feed, carriage returns removed."""
    return F.regexp_replace(F.substring_index(content, "\n", 1), "\r", "")


def first_data_line(content: Column) -> Column:
    """The first line that is neither blank nor a header, trimmed; empty if there is none, NULL for NULL content.

    Only the start of the text is read, and the line is the one that :func:`parse_content` finds.
    """
    start = lambda text: F.ltrim(text, F.lit(" \r\n"))
    line = lambda text: trim_line(F.substring_index(text, "\n", 1))
    body = start(content)
    rest = F.substring(body, F.length(F.substring_index(body, "\n", 1)) + 2, F.length(body))
    return F.when(has_header_keyword(line(body)), line(start(rest))).otherwise(line(body))


def parse_content(files: DataFrame, content_col: str = "content", out_col: str = "parsed",
                  keywords=HEADER_KEYWORDS) -> DataFrame:
    """Parse each file's text into a struct of header flag, points and bad lines.

    Lines are numbered from 0 at every line feed.  Carriage returns and
    spaces around a line are trimmed and blank lines skipped.  The first
    non-blank line is a header when it contains a keyword.  Any other line
    with exactly two comma fields, each a decimal or ``nan``, is a point;
    the rest are bad lines.  NULL content gives a NULL struct.

    Intermediate arrays are bound once with :func:`let`, so no line is
    parsed twice; the whole parse stays row-local.
    """
    content = F.col(content_col)
    lines = F.transform(F.split(content, "\n"),
                        lambda l, i: F.struct(i.cast("bigint").alias("line_no"), trim_line(l).alias("text")))
    nonblank = F.filter(lines, lambda x: x["text"] != F.lit(""))

    def classify(x: Column) -> Column:
        return let(F.split(x["text"], ","), lambda f: F.struct(
            x["line_no"].alias("line_no"), x["text"].alias("text"), f.alias("fields"),
            ((F.size(f) == 2) & is_decimal_or_nan(F.get(f, 0)) & is_decimal_or_nan(F.get(f, 1))).alias("ok")))

    def from_nonblank(nb: Column) -> Column:
        header = F.coalesce(has_header_keyword(F.get(nb, 0)["text"], keywords), F.lit(False))
        return let(header, lambda hdr: let(
            F.when(hdr, F.slice(nb, 2, F.greatest(F.size(nb) - 1, F.lit(0)))).otherwise(nb),
            lambda body: let(F.transform(body, classify), lambda cls: F.struct(
                hdr.alias("has_header"),
                F.size(body).alias("n_data_lines"),
                F.transform(F.filter(cls, lambda c: c["ok"]), lambda c: F.struct(
                    c["line_no"].alias("line_no"),
                    parse_decimal(F.get(c["fields"], 0)).alias("wavenumber"),
                    parse_decimal(F.get(c["fields"], 1)).alias("intensity"))).alias("points"),
                F.transform(F.filter(cls, lambda c: ~c["ok"]), lambda c: F.struct(
                    c["line_no"].alias("line_no"), c["text"].alias("text"),
                    F.size(c["fields"]).alias("n_fields"))).alias("bad_lines"),
                F.get(body, 0)["text"].alias("first_data_line")))))

    parsed = F.when(content.isNotNull(), let(nonblank, from_nonblank))
    return files.withColumn(out_col, parsed)


def parsed_files(files: DataFrame) -> DataFrame:
    """Files with a ``parsed`` struct column (see :func:`parse_content`)."""
    return parse_content(files)


def file_points(parsed: DataFrame) -> DataFrame:
    """One row per point line: ``row_key`` is the line number in the file."""
    return parsed.select(
        "run_id", "file_id", "file_name",
        F.explode("parsed.points").alias("p"),
    ).select("run_id", "file_id", "file_name", F.col("p.line_no").alias("row_key"),
             F.col("p.wavenumber").alias("wavenumber"), F.col("p.intensity").alias("intensity"))


def file_rejects(parsed: DataFrame) -> DataFrame:
    """Unreadable files, files without points and lines that are not points."""
    file_level = parsed.select(
        "run_id", "file_id", "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        F.when(F.col("content").isNull(), F.lit("unreadable"))
        .when(F.size("parsed.points") == 0, F.lit("no points")).alias("reason"),
        F.lit(None).cast("string").alias("line"),
    ).filter(F.col("reason").isNotNull())
    line_level = parsed.select(
        "run_id", "file_id", "file_name", F.explode("parsed.bad_lines").alias("b"),
    ).select("run_id", "file_id", "file_name", F.col("b.line_no").alias("line_no"),
             F.lit("not a point").alias("reason"), F.col("b.text").alias("line"))
    return file_level.unionByName(line_level)


def line_rows(files: DataFrame, keywords=HEADER_KEYWORDS) -> DataFrame:
    """Every non-blank line of every file as a row, classified with built-ins.

    The header is found from the file text itself: the first non-blank line
    follows the run of blank lines at the start, and its number is the count
    of line feeds in that run.  The lines are then exploded and classified
    by code-generated expressions (no lambdas), which is the fast path for
    outputs that are one row per line anyway.
    Columns: the file columns, ``line_no``, ``text``, ``is_header``, ``is_point``,
    ``wavenumber``, ``intensity``.
    """
    content = F.col("content")
    lead = F.regexp_extract(content, r"^((?:[ \r]*\n)*)", 1)
    first = trim_line(F.substring_index(F.substring(content, F.length(lead) + 1, F.length(content)), "\n", 1))
    df = files.filter(content.isNotNull()).withColumn(
        "_hdr_no", (F.length(lead) - F.length(F.replace(lead, F.lit("\n"), F.lit("")))).cast("bigint")
    ).withColumn("_hdr", (first != F.lit("")) & has_header_keyword(first, keywords))
    ex = df.select(*[c for c in files.columns if c != "content"], "_hdr_no", "_hdr",
                   F.posexplode(F.split(content, "\n")).alias("line_no", "_raw"))
    ex = ex.withColumn("text", trim_line(F.col("_raw"))).filter(F.col("text") != F.lit(""))
    ex = ex.withColumn("is_header", F.col("_hdr") & (F.col("line_no") == F.col("_hdr_no")))
    f0 = F.substring_index(F.col("text"), ",", 1)
    rest = F.substring(F.col("text"), F.length(f0) + 2, F.length("text"))
    two = (F.length(F.col("text")) - F.length(F.replace(F.col("text"), F.lit(","), F.lit("")))) == 1
    ok = two & is_decimal_or_nan(f0) & is_decimal_or_nan(rest) & ~F.col("is_header")
    return (ex.withColumn("is_point", ok)
            .withColumn("wavenumber", F.when(ok, parse_decimal(f0)))
            .withColumn("intensity", F.when(ok, parse_decimal(rest)))
            .withColumn("line_no", F.col("line_no").cast("bigint"))
            .drop("_raw", "_hdr", "_hdr_no"))


def file_points_fast(files: DataFrame) -> DataFrame:
    """Points of every file through :func:`line_rows`; same rows as :func:`file_points`."""
    return line_rows(files).filter(F.col("is_point")).select(
        "run_id", "file_id", "file_name", F.col("line_no").alias("row_key"), "wavenumber", "intensity")
