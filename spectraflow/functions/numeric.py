"""Numeric column expressions that must agree bit for bit with the labels and
bins that existing lab files carry.

All functions take and return :class:`pyspark.sql.Column` objects and use
only built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as it appears in spectrum files and matrices:
# optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# The same with an optional exponent, as stored matrices may have it.
NUMBER_PATTERN = DECIMAL_PATTERN[:-1] + r"([eE][+-]?[0-9]+)?$"

# 2**27 + 1, the splitting constant of Dekker's exact product.
_SPLITTER = 134217729.0


def parse_decimal(text: Column) -> Column:
    """Read trimmed decimal text as a double; ``nan`` (any case) and anything
    else that is not a plain decimal give NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def is_decimal_or_nan(text: Column) -> Column:
    """True when trimmed text is a plain decimal or ``nan`` in any case."""
    t = F.trim(text)
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | (F.lower(t) == F.lit("nan")), F.lit(False))


def parse_number(text: Column) -> Column:
    """Lenient numeric cell: anything Spark reads as a double, with NaN as NULL."""
    v = F.trim(text).try_cast("double")
    return F.when(~F.isnan(v), v)


def _round_magnitude(v: Column, decimals: int) -> Column:
    """|v| rounded to ``decimals`` places the way Python rounds a float.

    Python rounds the exact binary value, ties to even.  ``p = |v| * 10**d``
    is itself rounded, so the rounding error of that product is recovered
    with Dekker's splitting; when ``p`` lands exactly on a half, the error
    says on which side the exact product lies.
    """
    scale = float(10 ** decimals)
    a = F.abs(v)
    p = a * F.lit(scale)
    c = a * F.lit(_SPLITTER)
    hi = c - (c - a)
    err = (hi * F.lit(scale) - p) + (a - hi) * F.lit(scale)
    half = (p - F.floor(p)) == F.lit(0.5)
    m = F.when(half & (err != F.lit(0.0)), p + F.signum(err) * F.lit(0.5)).otherwise(F.rint(p))
    return m / F.lit(scale)


def format_fixed(v: Column, decimals: int) -> Column:
    """``f"{v:.{decimals}f}"`` as Python prints it, including ``-0.0000``."""
    mag = _round_magnitude(v, decimals)
    negative = F.substring(v.cast("string"), 1, 1) == F.lit("-")
    body = F.format_string(f"%.{decimals}f", mag)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body))


def label_value(label_number: Column) -> Column:
    """The number shown in a generated label, with negative zero stored as 0."""
    x = label_number.try_cast("double")
    return F.when(x == F.lit(0.0), F.lit(0.0)).otherwise(x)


def round_half_even(v: Column, decimals: int) -> Column:
    """Python's ``round(v, decimals)`` as a double (exact binary value, ties to even)."""
    return label_value(format_fixed(v, decimals))


def python_mod(x: Column, y: Column) -> Column:
    """Python's float ``x % y`` for positive ``y``: the result takes y's sign."""
    r = x % y
    return F.when(r < F.lit(0.0), r + y).otherwise(r)


def float_bin_key(x: Column, width: float = 0.1) -> Column:
    """Exact floor of ``x`` over the double nearest ``width``.

    This is what floating-point floor division gives.  Because the double
    nearest 0.1 lies slightly above 0.1, exact tenths such as 1000.0 fall one
    bin lower (9999).  The remainder is exact, so ``x - x % w`` is an exact
    multiple of ``w`` and rounding the quotient recovers it.
    """
    w = F.lit(float(width))
    r = x % w
    q = F.round((x - r) / w).cast("bigint")
    return q - F.when(r < F.lit(0.0), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def decimal_bin_key(x: Column) -> Column:
    """``floor(10 * d)`` with ``d`` the value rounded half-up to 6 decimals in
    exact decimal arithmetic, so that exact tenths keep their own bin."""
    d = x.try_cast("decimal(24,6)")
    return F.floor(d * F.lit(10)).cast("bigint")


def bin_wavenumber(key: Column) -> Column:
    """Centre-free grid value of a bin: ``key / 10``."""
    return key.cast("double") / F.lit(10.0)
