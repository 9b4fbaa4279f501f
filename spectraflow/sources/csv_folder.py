"""Read folders of spectrum CSV files into the ``spectrum_files`` shape.

Every ``*.csv`` file (any case) directly in the folders is read whole, so its
lines keep their numbers, and becomes one row: the same shape the uploaded
``spectrum_files`` table has, so all spectrum jobs apply to files on disk.
Spark skips empty files and names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_GLOB = "*.[cC][sS][vV]"


def scan_spectrum_folder(spark: SparkSession, path: str, glob: str = CSV_GLOB,
                         recursive: bool = False) -> DataFrame:
    """One row per file: ``file_id, run_id, folder, file_name, content, uploaded_at``.

    ``folder`` is the file's parent directory and ``run_id`` a hash of it, so
    a tree with one folder per run reads as many runs at once (set
    ``recursive=True``).  File names come back percent-decoded, keeping
    ``t = 0.25`` readable for the time grammar.
    """
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path, wholetext=True).select(
        F.col("value").alias("content"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"))
    name = F.url_decode(F.replace(F.col("_name"), F.lit("+"), F.lit("%2B")))
    parent = F.url_decode(F.regexp_replace(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")), r"/[^/]*$", ""))
    return raw.select(
        F.xxhash64("_path").alias("file_id"), F.xxhash64(parent).alias("run_id"), parent.alias("folder"),
        name.alias("file_name"), "content", "uploaded_at")
