"""Streaming ingest: any arrival order and a restart give the batch result."""

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from conftest import rows_of
from spectraflow.plans import instrument_jobs, matrix_jobs, run_jobs, spectrum_jobs
from spectraflow.streaming import jobs as stream
from tables import SCHEMAS, matrix, spectrum_file, ts, write_tables


def pieces(table, parts):
    """Split ``table`` into ``parts`` slices, newest rows first."""
    n = table.num_rows
    table = table.take(list(range(n))[::-1])
    size = max(1, -(-n // parts))
    return [table.slice(k * size, size) for k in range(parts) if table.slice(k * size, size).num_rows]


CASES = [
    ("spectrum_files", stream.run_spectrum_file_ingest, "points", spectrum_jobs.spectrum_file_points,
     ["run_id", "file_id", "file_name", "row_key", "wavenumber", "intensity"]),
    ("sweep_settings", stream.run_settings_upsert, "current", run_jobs.current_sweep_settings, None),
    ("matrix_lines", stream.run_matrix_points, "points", matrix_jobs.matrix_points, None),
]


@pytest.mark.parametrize("table,runner,output,batch_job,cols", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_matches_batch(spark, data_root, table, runner, output, batch_job, cols):
    source = f"{data_root}/odd"
    arrow = pq.read_table(f"{source}/{table}.parquet")
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = pieces(arrow, 4)
    # Half of the deliveries arrive, the job stops; the rest arrive and it resumes.
    for k, piece in enumerate(parts[:2]):
        pq.write_table(piece, f"{inbox}/{table}-{k:03d}.parquet")
    runner(spark, inbox, state, max_files=1)
    for k, piece in enumerate(parts[2:], start=2):
        pq.write_table(piece, f"{inbox}/{table}-{k:03d}.parquet")
    runner(spark, inbox, state, max_files=1)
    got = (stream.current_upload_rows(spark, state) if table == "spectrum_files"
           else spark.read.parquet(f"{state}/{output}"))
    want = batch_job(spark, source)
    cols = cols or want.columns
    assert rows_of(got.collect(), cols) == rows_of(want.collect(), cols)


def test_reupload_replaces_points_and_rejects(spark):
    """Good files that come again as junk lose their points, and the other way round."""
    inbox, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    # Invented uploads; "junk" stands for a damaged file.
    first = [spectrum_file(1, 1, "a.csv", "1000.05,1\n"), spectrum_file(2, 1, "b.csv", "junk")]
    then = [spectrum_file(3, 1, "a.csv", "junk", minutes=60), spectrum_file(4, 1, "b.csv", "1000.05,0.0004\n", minutes=60)]
    for k, rows in enumerate((first, then)):
        folder = write_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), spectrum_files=rows)
        spark.read.parquet(f"{folder}/spectrum_files.parquet").write.parquet(f"{inbox}/spectrum_files-{k}.parquet")
        stream.run_spectrum_file_ingest(spark, inbox, state)
    points = stream.current_upload_rows(spark, state).collect()
    assert [(r.file_id, r.intensity) for r in points] == [(4, 0.0004)]
    assert {r.file_id for r in stream.current_upload_rows(spark, state, "rejects").collect()} == {3}


@pytest.mark.parametrize("job,batch", [
    (stream.stream_spectrum_file_ingest, spectrum_jobs.spectrum_file_points),
    (stream.stream_settings_upsert, run_jobs.current_sweep_settings),
    (stream.stream_instrument_decode, instrument_jobs.convert_series_files),
    (stream.stream_matrix_points, matrix_jobs.matrix_points),
])
def test_streams_read_folders_of_part_files(spark, data_root, job, batch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("spectrum_files", "sweep_settings", "instrument_files", "matrix_lines", "runs"):
        spark.read.parquet(f"{data_root}/odd/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    got, want = job(spark, folder), batch(spark, folder)
    if job is stream.stream_instrument_decode:
        series = want.select("file_id").distinct()
        got = got.join(series, "file_id", "left_semi")
    columns = [c for c in want.columns if c in got.columns and c != "intensity"] if job is stream.stream_instrument_decode \
        else want.columns
    assert rows_of(got.collect(), columns) == rows_of(want.collect(), columns)


def test_matrix_lines_wait_for_their_header(spark):
    """Data lines come first, then some of them again with the header; stored files of earlier batches stay as they are."""
    inbox, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    lines = matrix(1, 7, "Wavenumber,a,b\n1000.0,1,2\n1001.0,3,") + matrix(2, 7, "Wavenumber,c\n1000.0,9")
    deliveries = [[lines[1], lines[3], lines[4]], [lines[0], lines[1]], [lines[2], lines[1], lines[0]]]
    want, before = [{2: 1}, {1: 2, 2: 1}, {1: 4, 2: 1}], {}
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, SCHEMAS["matrix_lines"]).coalesce(1).write.parquet(f"{inbox}/matrix_lines-{k}.parquet")
        stream.run_matrix_points(spark, inbox, state)
        found = stream.streamed_matrix_points(spark, state).collect()
        assert {i: sum(r.matrix_id == i for r in found) for i in {r.matrix_id for r in found}} == want[k]
        files = {p: p.stat().st_mtime_ns for p in Path(state).glob("[phw]*/**/*.parquet")}
        assert before.items() <= files.items()
        before = files
    assert {(r.label, r.wavenumber): r.intensity for r in found if r.matrix_id == 1} == {
        ("a", 1000.0): 1.0, ("b", 1000.0): 2.0, ("a", 1001.0): 3.0, ("b", 1001.0): None}


@pytest.mark.parametrize("job", [stream.stream_spectrum_file_ingest, stream.stream_settings_upsert,
                                 stream.stream_instrument_decode, stream.stream_matrix_points], ids=lambda f: f.__name__)
def test_empty_tables_stream_to_empty_results(spark, tables_dir, job):
    """Invented settings without a sweep are no settings; all other tables have no rows at all."""
    folder = write_tables(spark, tables_dir, sweep_settings=[(1, 1, ts(0), "none", *[None] * 7)])
    assert job(spark, folder).count() == 0
