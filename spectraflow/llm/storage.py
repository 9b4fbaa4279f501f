"""Intermediate tables in the session's shared folder.

Operators that read a costly result more than once write it as Parquet below
``spark.checkpoint.dir`` and go on from the files, so a lost executor costs a
re-read and not a recomputation.  Tables that a later step has replaced are
removed by the run that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_folder


class Workspace:
    """Folders that one run of an operator writes and may remove again."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = job_folder(spark, name)
        self._made: dict[int, str] = {}
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the files."""
        path = self.path(name)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(stored)] = path
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Delete a table that :meth:`store` of this run returned and nothing reads any more."""
        path = self._made.pop(id(stored))
        jvm = self.spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
