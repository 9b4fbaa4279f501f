"""Quality rules whose cutoffs carry a guarantee.

Every document gets a few counts from built-in expressions.  Rules reject a
document when a ratio of them exceeds a cutoff.  Cutoffs are chosen per length
stratum on labelled documents.  They are lowered one at a time in a fixed order,
and each step is admitted only if an exact binomial test shows that all rules
together reject less than the tolerated share of good documents.  The first step
that fails ends the search, so the tests of a stratum need no correction for
their number.  A rule that no step reached does not apply in that stratum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import let

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Ratios (count, of) that count against a document when they exceed a cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)
CLEAR = 0.3  # from this cutoff on any rule tells bad text
STRATA = (100, 500)  # words at which a longer stratum begins


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more, from the words' hashes."""
    starts = F.when(F.size(hashes) > WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        def places(ordered: Column) -> Column:
            same = lambda a, b: F.coalesce(a["window"] == b["window"], F.lit(False))
            return F.transform(F.filter(ordered, lambda x, j: same(x, F.get(ordered, j - 1))
                                        | same(x, F.get(ordered, j + 1))), lambda x: x["place"])

        def span(at: Column) -> Column:
            reach = F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("window"), i.alias("place"))))
        return let(F.sort_array(let(ordered, places)), span)

    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0))
               .otherwise(covered(found)))


def measure(docs: DataFrame) -> DataFrame:
    """Add a struct ``m`` of counts over the whole text; a null text has no words.

    Words are runs of characters other than ASCII white space.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("bigint")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, SPACE), lambda x: x != "")
    counts = let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        let(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("bigint").alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n_lines"), (
        F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")))
    others = [c for c in docs.columns if c not in ("m", "words", "lines")]
    return (docs.select(*others, counts.alias("words"), by_line.alias("lines"), kept(SPACE).alias("word_chars"),
                        kept(r"[^#*$%&|<>]+").alias("n_symbols"), kept(r"[^\p{Lu}]+").alias("n_capitals"))
            .select(*others, F.struct("words.n_words", "word_chars", "n_symbols", "n_capitals", "lines.n_lines",
                                      "lines.n_dup_lines", "words.n_repeat_words").alias("m")))


def base_failed(m: Column) -> Column:
    """Fewer than 20 words, or more than 30 in 100 words in repeated windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def _stratum(m: Column) -> Column:
    return sum(((m["n_words"] >= n).cast("int") for n in STRATA), F.lit(0))


def _ratio(m: Column, rule: str) -> Column:
    count, of = RULES[rule]
    return m[count] / F.greatest(m[of], F.lit(1))


def chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """Exact probability of ``k`` or fewer hits among ``n`` when each has the chance ``share``.

    Terms are summed through their logarithms.  From the expected number of
    hits on the answer is no proof of anything, and 1 is returned.
    """
    first = n * math.log1p(-share)
    odds = math.log(share) - math.log1p(-share)
    step = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k.cast("bigint"))).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.cast("double").alias("term"), F.exp(first).cast("double").alias("total")),
        lambda a, j: F.struct((a["term"] + F.log((n - j + 1) / j) + odds).alias("term"),
                              (a["total"] + F.exp(a["term"] + F.log((n - j + 1) / j) + odds)).alias("total")))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(step["total"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, label: str = "quality",
                   false_rejections: float = 0.01, error: float = 0.05) -> DataFrame:
    """One row per stratum with the lowest admitted cutoff of each rule, or null.

    With probability ``1 - error`` all rules together reject at most the share
    ``false_rejections`` of the good documents (label 1) of every stratum.
    All labelled documents that pass the fixed rules count.  The result never
    has more rows than there are strata.

    The order of steps is fixed.  All rules come down to ``CLEAR`` first.  Then
    the first rule goes on to its lowest cutoff, since prose hardly holds
    symbols, and the others follow together.  Rejections only grow along the
    way, so the steps that pass the test are those before the first failure.
    """
    good = labels.filter(F.col(label) == 1).select("doc_id").distinct()
    m = F.col("m")
    known = measured.filter(~base_failed(m)).join(good, "doc_id").select(_stratum(m).alias("stratum"), "m")
    lowered = [(rule, cutoff) for cutoff in sorted(CUTOFFS, reverse=True) for rule in RULES]
    steps = sorted(lowered, key=lambda step: 0 if step[1] >= CLEAR else 1 if step[0] == next(iter(RULES)) else 2)
    first = F.coalesce(*[F.when(_ratio(m, rule) > cutoff, F.lit(i)) for i, (rule, cutoff) in enumerate(steps)],
                       F.lit(len(steps)))  # the step from which on a document is rejected
    counts = known.select("stratum", first.alias("first")).groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.sum((F.col("first") <= i).cast("bigint")).alias(f"rejected_{i}") for i in range(len(steps))])
    level = error / (len(STRATA) + 1)
    admitted = [chance_of_at_most(F.col(f"rejected_{i}"), F.col("n"), false_rejections) <= level for i in range(len(steps))]
    return counts.select("stratum", *[F.coalesce(*[
        F.when(admitted[i], F.lit(cutoff)) for i, (name, cutoff) in reversed([*enumerate(steps)]) if name == rule
    ]).alias(f"most_{rule}") for rule in RULES])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``: false if the fixed rules or any admitted cutoff reject the document."""
    m = F.col("m")
    joined = measured.withColumn("stratum", _stratum(m)).join(F.broadcast(cutoffs), "stratum", "left")
    exceeded = [F.coalesce(_ratio(m, rule) > F.col(f"most_{rule}"), F.lit(False)) for rule in RULES]
    any_exceeded = exceeded[0]
    for one in exceeded[1:]:
        any_exceeded = any_exceeded | one
    return (joined.withColumn("base_failed", base_failed(m)).withColumn("kept", ~(F.col("base_failed") | any_exceeded))
            .drop("stratum", *[f"most_{rule}" for rule in RULES]))
