"""Positions within groups that stay balanced when one group is huge.

``row_number()`` over a window partitioned by run puts a whole run in one
task; a continuous monitoring run can hold a large share of all files.  Here
rows are range partitioned on the full sort key instead, so a hot group is
split across many tasks.  Each task numbers its sorted rows locally, a small
per-(partition, group) count table turns those into offsets, and the offsets
are joined back on (partition, group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import has_checkpoint_dir, materialize


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``rank_col``: each row's position within its group.

    ``order_cols`` (columns or names) must order the rows of a group totally,
    for instance by ending with a unique id; the ranking is then
    deterministic and survives recomputation after a lost executor.
    """
    spark = df.sparkSession
    if not has_checkpoint_dir(spark):
        # Without a shared checkpoint folder the two reads of the numbered
        # rows below could sample different range bounds (the sampling seed
        # depends on the RDD), so fall back to an exact window.
        w = Window.partitionBy(*group_cols).orderBy(
            *[F.col(c) if isinstance(c, str) else c for c in order_cols])
        return df.withColumn(rank_col, (F.row_number().over(w) - 1).cast("bigint"))
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(n) for k, n in zip(keys, key_names)])
    ordered = (keyed.repartitionByRange(num_partitions, *key_names)
               .sortWithinPartitions(*key_names)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    # Both the counts and the join read these numbered rows; a checkpoint
    # makes them read the very same partitions even if the range exchange
    # were planned twice.
    ordered = materialize(ordered)
    counts = ordered.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"),
                                                      F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = ordered.join(offsets.select("_pid", *group_cols, "_first", "_off"), ["_pid", *group_cols])
    out = ranked.withColumn(rank_col, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
    return out.drop("_pid", "_mid", "_first", "_off", "_n", *key_names)
