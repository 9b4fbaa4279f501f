"""Text expressions: CSV header fields, natural sort keys and line cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a leading comma: a double-quoted field (quotes doubled
# inside) or a run of non-comma characters.  The comma is prepended to every
# field so that no match is empty and Java's matcher never skips a character.
# Quantifiers are possessive: a stray quote in a long header costs no stack.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"$'


def drop_trailing_cr(line: Column) -> Column:
    """Remove the carriage returns a CRLF file leaves at the end of a line."""
    return F.regexp_replace(line, "\r+$", "")


def unquote(field: Column) -> Column:
    """Remove surrounding double quotes and undouble inner quotes."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    return F.when(field.rlike(_QUOTED), inner).otherwise(field)


def raw_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes; quotes stay."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))


def csv_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes; quotes are removed."""
    return F.transform(raw_fields(line), unquote)


def natural_key(name: Column) -> Column:
    """Sort key that orders names naturally: ``s2`` before ``s10``.

    The name splits into maximal runs of ASCII digits and of other
    characters.  A digit run becomes ``(0, length without leading zeros,
    digits without leading zeros)`` so that it compares as an unsigned
    integer of any length; a text run becomes ``(1, 0, text)`` and compares
    by code points (Spark compares UTF-8 bytes, which is the same order).
    Arrays compare piece by piece and a prefix sorts first.
    """
    pieces = F.regexp_extract_all(name, F.lit(r"[0-9]+|[^0-9]+"), F.lit(0))

    def piece(p: Column) -> Column:
        is_digit = p.rlike(r"^[0-9]")
        digits = F.regexp_replace(p, r"^0+", "")
        return F.when(
            is_digit,
            F.struct(F.lit(0).alias("kind"), F.length(digits).alias("size"), digits.alias("text")),
        ).otherwise(F.struct(F.lit(1).alias("kind"), F.lit(0).alias("size"), p.alias("text")))

    return F.transform(pieces, piece)


def trim_line(line: Column) -> Column:
    """Trim carriage returns and spaces from both ends of a line."""
    return F.regexp_replace(line, r"^[\r ]+|[\r ]+$", "")
