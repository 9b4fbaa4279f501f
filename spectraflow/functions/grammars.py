"""Text grammars that read numbers back out of file names and labels.

Each grammar is a search for the first match, the same in Spark's (Java)
regular expressions as in the tools that wrote the labels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Acquisition time written into a file name, e.g. "x t = 7.50 s.csv"; group 1.
FILE_TIME_PATTERN = r"t\s*=\s*([\d.]+)"
# Potential label such as "0.2500 V"; whole match.  An integer loses its sign.
POTENTIAL_PATTERN = r"[-+]?\d*\.\d+|\d+"
# First signed number anywhere in a label; group 1.
FIRST_NUMBER_PATTERN = r"([-+]?\d*\.?\d+)"
# Number that ends a label, optionally followed by "s"; group 1.
TRAILING_NUMBER_PATTERN = r"([-+]?\d*\.?\d+)\s*s?$"

# Lower-cased substrings that mark the first line of a spectrum file as a header.
HEADER_KEYWORDS = ("wavenumbers", "cm^-1", "absorbance", "a.u.")


def _extract_number(text: Column, pattern: str, group: int) -> Column:
    found = F.regexp_extract(text, pattern, group)
    return F.when(text.rlike(pattern), found.try_cast("double"))


def parse_potential(label: Column) -> Column:
    """Potential read with the grammar of the step suggestion and CV thinning."""
    return _extract_number(label, POTENTIAL_PATTERN, 0)


def parse_first_number(label: Column) -> Column:
    """First number of a label, the grammar of cropping and axis extents."""
    return _extract_number(label, FIRST_NUMBER_PATTERN, 1)


def parse_trailing_number(label: Column) -> Column:
    """Number ending a label (optionally followed by ``s``), used by time shifting."""
    return _extract_number(label, TRAILING_NUMBER_PATTERN, 1)


def file_stem(name: Column) -> Column:
    """File name without its last extension (text from the last dot on)."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def parse_file_time(name: Column) -> Column:
    """Acquisition time after ``t =`` in a file name's stem; NULL when absent or
    not a valid number (``1.2.3``)."""
    return _extract_number(file_stem(name), FILE_TIME_PATTERN, 1)


def has_header_keyword(line: Column, keywords=HEADER_KEYWORDS) -> Column:
    """True when the lower-cased line contains any keyword as a plain substring."""
    low = F.lower(line)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | low.contains(F.lit(k))
    return F.coalesce(cond, F.lit(False))
