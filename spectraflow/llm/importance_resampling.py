"""Draw the documents of a corpus that look most like a target collection.

Word runs are hashed into buckets.  A bucket's gain is the log-ratio of its
share in the target to its share in the corpus, and a document's weight the sum
of the gains of its word runs, looked up in one array.  Adding Gumbel noise to
the weights and taking the highest scores draws without replacement in
proportion to ``exp(weight / 1000)``.

The number of documents to draw grows with the corpus, so they are never sorted
to find the last one: the cutoff is found by bisection, where each job counts
rows over the stored scores.  Only drawn rows are then range-partitioned for
their ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import indices, let
from ..operators.ranking import rank_within
from .storage import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# All ASCII characters besides digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
HALVINGS = 4  # that one counting job decides


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def feature_buckets(words: Column, max_run: int, buckets: int) -> Column:
    """Bucket of every run of 1 to ``max_run`` consecutive words, repeats included."""
    def runs(of: Column, n: int) -> Column:
        return F.transform(indices(F.size(of) - n + 1), lambda i: F.array_join(F.slice(of, i + 1, n), " "))

    found = words if max_run == 1 else let(words, lambda of: F.concat(of, *[runs(of, n) for n in range(2, max_run + 1)]))
    return F.transform(found, lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int) -> list[int]:
    """Gain of every bucket in thousandths; both tables hold arrays ``found`` of buckets."""
    both = corpus.select(F.explode("found").alias("bucket"), F.lit(0).alias("wanted")).unionByName(
        target.select(F.explode("found").alias("bucket"), F.lit(1).alias("wanted")))
    counts = both.groupBy("bucket").agg(F.count_if(F.col("wanted") == 0).alias("s"),
                                        F.count_if(F.col("wanted") == 1).alias("t"))
    counted = corpus.sparkSession.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    s, t = (F.coalesce(c, F.lit(0)).cast("double") for c in ("s", "t"))
    sums = counts.agg(F.sum("s").cast("double").alias("all_s"), F.sum("t").cast("double").alias("all_t"))
    all_s, all_t = (x or 0.0 for x in sums.first())
    ratio = (t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets))
    rows = counted.select("bucket", F.floor(1000 * F.ln(ratio)).alias("gain")).collect()  # one row per bucket
    return [row.gain for row in sorted(rows)]


def noise(row_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths from a hash of the seed and the id; null for a null id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), row_id.cast("string")), 256), 1, 8)
    h = F.conv(digits, 16, 10).cast("double")
    return -1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0))


def highest_reached(rows: DataFrame, key: Column, wanted: int) -> int:
    """Largest value ``v`` for which at least ``wanted`` rows have ``key >= v``.

    Bisection: a job counts the rows at or above all thresholds that the next
    ``HALVINGS`` steps could ask for, so a 64-bit key takes 16 short jobs at most.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        pieces = 2 ** HALVINGS
        cuts = sorted({low + -(-(high - low) * i // pieces) for i in range(1, pieces + 1)})
        counts = rows.agg(*[F.count_if(key >= cut) for cut in cuts]).first()
        reached = sum(n >= wanted for n in counts)
        low, high = ([low] + cuts)[reached], (cuts[reached] - 1 if reached < len(cuts) else high)
    return low


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, max_run: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents against ``target`` and rank the ``percent`` in 100 that are drawn.

    Returns ``id_col, n_features, weight, score, rank``, one row per document;
    ``rank`` counts from 1 and is null for documents that aren't drawn.  Only
    documents of ``least_words`` words or more can be drawn; equal scores are
    drawn by smaller id.  A null text has no words.  A row without an id gets
    a weight, but no score, and is never drawn.  Repeated rows count one by one.
    Other columns of either table are ignored.
    """
    work = Workspace(docs.sparkSession, "importance-resampling")
    words = words_of(F.col(text_col))
    found = work.store(docs.select(
        F.col(id_col).alias("id"), F.size(words).alias("n_words"),
        feature_buckets(words, max_run, buckets).alias("found")), "buckets")
    gains = bucket_gains(found, target.select(feature_buckets(words, max_run, buckets).alias("found")), buckets)
    gain_of = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")  # folded to one constant
    weight = F.aggregate("found", F.lit(0).cast("bigint"), lambda total, b: total + F.get(gain_of, b))
    scored = found.select("id", "n_words", F.size("found").cast("bigint").alias("n_features"), weight.alias("weight"))
    scored = work.store(scored.withColumn(
        "score", F.col("weight") + F.floor(noise(F.col("id"), seed)).cast("bigint")), "scores")
    work.drop(found)

    able = scored.filter((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    wanted = percent * able.count() // 100
    drawn = F.lit(False)
    if wanted:
        cutoff = highest_reached(able, F.col("score"), wanted)
        above = able.filter(F.col("score") > cutoff).count()
        # The complement turns small ids into large keys without leaving 64 bits.
        last = highest_reached(able.filter(F.col("score") == cutoff), F.bitwise_not("id"), wanted - above)
        drawn = (F.col("n_words") >= least_words) & (
            (F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.bitwise_not("id") >= last)))
        drawn = F.coalesce(drawn, F.lit(False))
    ranked = rank_within(scored.filter(drawn), [], [F.bitwise_not("score"), F.col("id")])
    # Rows that repeat an id can tie at the very end: only the first of them are drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < wanted, F.col("rank") + 1))
    left = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(left).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
