"""Incremental ingestion with Structured Streaming.

Each job reads a lab table as a file stream and merges every micro-batch
into state tables with ``foreachBatch``.  Merges are written so that the
final state does not depend on arrival order, batching or restarts:

* files and matrix lines are only added to: each batch has its own partition,
  and readers pick the latest upload of a name or the first copy of a line;
* current settings are partitioned by a hash bucket of their run, and a batch
  rewrites only the buckets it touches (dynamic partition overwrite), from the
  stored state plus the batch: the latest ``entered_at`` wins;
* so replaying a batch after a crash writes the same rows again;
* the stream's checkpoint folder records which source files were consumed,
  so a restart with the same folders resumes without loss or repeats.

Merged settings are checkpointed before they are written because they are
computed from the same folder they replace.  All state lives below the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import settings as ST
from ..session import job_folder, read_if_exists
from ..sources import instruments as I
from ..sources import matrices as M
from ..sources import spectrum_files as SFILES
from ..sources.tables import STREAMED

BUCKETS = 16


def _bucket(col, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def _replace(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Checkpoint ``df`` (it may read ``path``) and overwrite its partitions."""
    df = df.checkpoint(eager=True)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _source(spark: SparkSession, tables_dir: str, table: str, max_files: int | None) -> DataFrame:
    """Stream a table that is one file, several files or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(STREAMED[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A state table; empty before its first rows."""
    found = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- spectrum files

FILE_POINTS = ("run_id bigint, file_id bigint, file_name string, row_key bigint, wavenumber double, "
               "intensity double, batch_id bigint")
FILE_REJECTS = "run_id bigint, file_id bigint, file_name string, line_no bigint, reason string, line string, batch_id bigint"
FILE_NAMES = "run_id bigint, file_name string, file_id bigint, uploaded_at timestamp, batch_id bigint"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows to its own partition; a replayed batch replaces only itself."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_spectrum_file_ingest(spark: SparkSession, source_dir: str, state_dir: str,
                             max_files: int | None = None) -> None:
    """Add uploaded spectrum files to ``state_dir``: points, rejects and file names.

    Every batch only adds its own files' rows.  Which upload of a name is the
    current one is found when reading (:func:`current_upload_rows`), so a
    re-upload replaces earlier points and rejects whatever either held, in any
    order of arrival.  Resumable: call again with the same folders.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = SFILES.current_files(batch.filter(SFILES.is_csv_name(F.col("file_name")))).checkpoint(eager=True)
        _write_batch(SFILES.file_points_fast(files), f"{state_dir}/points", batch_id)
        _write_batch(SFILES.file_rejects(SFILES.parsed_files(files)), f"{state_dir}/rejects", batch_id)
        _write_batch(files.select("run_id", "file_name", "file_id", "uploaded_at"), f"{state_dir}/files", batch_id)

    _run(_source(spark, source_dir, "spectrum_files", max_files), handle, f"{state_dir}/_stream")


def current_upload_rows(spark: SparkSession, state_dir: str, output: str = "points") -> DataFrame:
    """``points`` or ``rejects`` of the latest upload of each file name of a run."""
    schema = {"points": FILE_POINTS, "rejects": FILE_REJECTS}[output]
    names = _stored(spark, f"{state_dir}/files", FILE_NAMES)
    latest = names.groupBy("run_id", "file_name").agg(
        F.max(F.struct("uploaded_at", "file_id", "batch_id")).alias("w")).select(
        "run_id", "file_name", "w.file_id", "w.batch_id")
    rows = _stored(spark, f"{state_dir}/{output}", schema)
    return rows.join(latest, ["run_id", "file_name", "file_id", "batch_id"], "left_semi").drop("batch_id")


def stream_spectrum_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``spectrum_files`` into current points per run folder and return them."""
    state = job_folder(spark, "spectrum-ingest")
    run_spectrum_file_ingest(spark, tables_dir, state)
    return current_upload_rows(spark, state).select(
        "run_id", "file_id", "file_name", "row_key", "wavenumber", "intensity")


# ---------------------------------------------------------------- settings

def run_settings_upsert(spark: SparkSession, source_dir: str, state_dir: str,
                        max_files: int | None = None) -> None:
    """Merge streamed setting entries into the current valid setting per (run, sweep)."""
    path = f"{state_dir}/current"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ST.current(batch).withColumn("bucket", _bucket(F.col("run_id")))
        touched = new.select("bucket").distinct()
        old = read_if_exists(spark, path, new.schema)
        rows = new if old is None else new.unionByName(
            old.join(touched, "bucket", "left_semi").select(*new.columns))
        merged = ST.latest(rows.drop("bucket")).select(*ST.SETTING_COLUMNS).withColumn(
            "bucket", _bucket(F.col("run_id")))
        _replace(merged, path, ["bucket"])

    _run(_source(spark, source_dir, "sweep_settings", max_files), handle, f"{state_dir}/_stream")


def stream_settings_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``sweep_settings`` into the current cyclic and linear setting per run."""
    state = job_folder(spark, "settings-upsert")
    run_settings_upsert(spark, tables_dir, state)
    return _stored(spark, f"{state}/current", STREAMED["sweep_settings"]).select(*ST.SETTING_COLUMNS)


# ---------------------------------------------------------------- instrument files

def run_instrument_decode(spark: SparkSession, source_dir: str, state_dir: str,
                          max_files: int | None = None) -> None:
    """Decode streamed instrument files into points and rejects.

    Each file is decoded from its own bytes, so a batch's output is written
    to its own ``batch_id`` partition; replaying the batch rewrites the
    same rows, and the stream checkpoint keeps finished batches from rerunning.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = I.decode(batch).checkpoint(eager=True)
        pts = I.points(I.spectra_rows(decoded)).withColumn("batch_id", F.lit(batch_id))
        rej = I.rejects(decoded).withColumn("batch_id", F.lit(batch_id))
        for df, name in ((pts, "points"), (rej, "rejects")):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(f"{state_dir}/{name}"))

    _run(_source(spark, source_dir, "instrument_files", max_files), handle, f"{state_dir}/_stream")


def stream_instrument_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``instrument_files`` into decoded points and return them."""
    state = job_folder(spark, "instrument-decode")
    run_instrument_decode(spark, tables_dir, state)
    out = _stored(spark, f"{state}/points", "file_id bigint, run_id bigint, spectrum_idx bigint, label string, "
                                            "row_key bigint, wavenumber double, intensity double")
    return out.select("file_id", "run_id", "spectrum_idx", "label", "row_key", "wavenumber", "intensity")


# ---------------------------------------------------------------- matrix lines

MATRIX_LINES = STREAMED["matrix_lines"] + ", batch_id bigint"
MATRIX_POINTS = ("matrix_id bigint, run_id bigint, spectrum_idx bigint, line_no int, label string, wavenumber double, "
                 "intensity double, batch_id bigint")


def run_matrix_points(spark: SparkSession, source_dir: str, state_dir: str,
                      max_files: int | None = None) -> None:
    """Unpivot streamed matrix lines, holding data lines until their header arrives.

    The state is the headers seen so far and the lines that came before theirs.
    A batch unpivots its own lines with a known header and the waiting lines
    whose header it brings, and only adds rows; nothing stored is rewritten.
    """
    def earlier(name: str, batch_id: int) -> DataFrame:
        # A replayed batch must not see what it wrote before.
        return _stored(spark, f"{state_dir}/{name}", MATRIX_LINES).filter(F.col("batch_id") < batch_id).drop("batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["matrix_id", "line_no"]).checkpoint(eager=True)
        known = earlier("headers", batch_id)
        brought = lines.filter("line_no = 0").join(known, "matrix_id", "left_anti")
        headers = known.unionByName(brought)
        data = lines.filter("line_no > 0")
        freed = earlier("waiting", batch_id).join(brought, "matrix_id", "left_semi")
        ready = data.join(headers, "matrix_id", "left_semi").unionByName(freed).dropDuplicates(["matrix_id", "line_no"])
        points = M.unpivot(M.wide_rows(ready, M.headers(headers)))
        _write_batch(points, f"{state_dir}/points", batch_id)
        _write_batch(data.join(headers, "matrix_id", "left_anti"), f"{state_dir}/waiting", batch_id)
        _write_batch(brought, f"{state_dir}/headers", batch_id)

    _run(_source(spark, source_dir, "matrix_lines", max_files), handle, f"{state_dir}/_stream")


def streamed_matrix_points(spark: SparkSession, state_dir: str) -> DataFrame:
    """Points unpivoted so far; of a line that was delivered in several batches, those of the first."""
    points = _stored(spark, f"{state_dir}/points", MATRIX_POINTS)
    first = points.groupBy("matrix_id", "line_no").agg(F.min("batch_id").alias("batch_id"))
    return points.join(first, ["matrix_id", "line_no", "batch_id"], "left_semi").drop("batch_id")


def stream_matrix_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``matrix_lines`` into long matrix points and return them."""
    state = job_folder(spark, "matrix-points")
    run_matrix_points(spark, tables_dir, state)
    return streamed_matrix_points(spark, state).select(
        "matrix_id", "run_id", "spectrum_idx", "line_no", "label", "wavenumber", "intensity")
