"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on.  ANSI mode stays on (the Spark default); the
# expressions in ``functions`` guard their own divisions and casts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Instrument files travel to Python in Arrow batches; keep a batch small so
    # that a few large series files cannot exhaust a worker.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.driver.memory": "12g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "spectraflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder.
    On a cluster it must be shared storage visible to every executor, so it
    is read from the session and never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that checkpoint or keep state")
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        root = fallback
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run below the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_exists(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet.

    Only a missing path counts as no table; every other error is raised, so a
    failed read can't be taken for an empty state.  With a schema, a folder
    that holds no data files reads as an empty table.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session names a checkpoint folder."""
    try:
        checkpoint_root(spark)
    except RuntimeError:
        return False
    return True


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint when the session names a folder.

    Long pipelines reuse their combined spectra several times; a checkpoint
    in the shared ``spark.checkpoint.dir`` keeps the plan small and lets a
    lost executor recover from storage instead of recomputing the combine.
    Without a configured folder the DataFrame is returned unchanged.
    """
    spark = df.sparkSession
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        return df
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
