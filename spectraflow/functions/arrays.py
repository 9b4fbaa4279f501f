"""Array helpers for higher-order expressions.

Catalyst inlines a projected column into the expression that consumes it
when the column is referenced once.  A reference inside a lambda counts
once but runs once per array element, so an inlined array expression would
be recomputed for every element.  :func:`let` evaluates an expression once
and hands it to the lambda body as a variable; lambdas in this library only
touch lambda variables and literals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and return ``body(value)``."""
    return F.get(F.transform(F.array(value), body), 0)


def indices(n: Column) -> Column:
    """``[0, 1, ..., n-1]`` as ints; empty when ``n <= 0`` (``sequence(0, -1)`` would count down)."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def pad_to(values: Column, n: Column) -> Column:
    """The first ``n`` elements of ``values``, padded with NULLs when shorter."""
    filler = F.array_repeat(F.lit(None).cast("double"), F.greatest(n.cast("int"), F.lit(0)))
    return F.slice(F.concat(values, filler), 1, F.greatest(n.cast("int"), F.lit(0)))


def bitmap_values(bucket: Column, bits: Column) -> Column:
    """Numbers whose bits Spark's bitmap aggregates set, for a bitmap and its bucket number.

    A bitmap holds 512 words of 64 bits; those without a set bit are skipped, so sparse bitmaps unpack fast.
    """
    words = let(bits, lambda stored: F.transform(F.sequence(F.lit(0), F.lit(511)), lambda w: F.conv(
        F.hex(F.substr(stored, w * 8 + 1, F.lit(8))), 16, -10).cast("bigint")))

    def positions(word: Column, w: Column) -> Column:
        # Bytes are stored in order, each with its lowest bit first.
        on = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda j: F.getbit(word, F.lit(56) - j + 2 * (j % 8)) == 1)
        return F.when(word == 0, F.array().cast("array<int>")).otherwise(F.transform(on, lambda j: w * 64 + j))

    found = F.flatten(F.transform(words, positions))
    return F.transform(found, lambda p: F.when(bucket > 0, (bucket - 1) * 32768 + p + 1).otherwise(bucket * 32768 - p))


def first_where(values: Column, holds: Callable[[Column], Column]) -> Column:
    """Index of the first value for which ``holds``, by binary search; the array's size if there is none.

    ``holds`` must be false up to some place of the array and true from there on.
    """
    def halve(state: Column, _: Column) -> Column:
        low, high = state["low"], state["high"]
        middle = F.shiftright(low + high, 1)
        return F.when(low == high, state).when(holds(F.get(values, middle)), F.struct(low.alias("low"), middle.alias("high"))) \
            .otherwise(F.struct((middle + 1).alias("low"), high.alias("high")))

    steps = F.sequence(F.lit(1), F.length(F.bin(F.size(values))))
    return F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.size(values).alias("high")), halve)["low"]
