"""Hand-worked cases: instrument runs, time differences, band changes, file potentials and run reports."""

import math
import random
import struct
from collections import Counter

from conftest import assert_same_rows
from pyspark.sql import functions as F
from spectraflow.operators.align import shared_bins
from spectraflow.operators.select import extreme_cells
from spectraflow.plans import instrument_jobs as IJ
from spectraflow.plans import matrix_jobs as MJ
from spectraflow.plans import run_jobs as RJ
from spectraflow.plans import spectrum_jobs as SJ
from spectraflow.sources.matrices import unpivot
from tables import matrix, run_row, spectrum_file, ts, write_tables

NAN = float("nan")


def binary(axis, *spectra):
    numbers = [*axis, *(x for s in spectra for x in s)]
    return bytearray(struct.pack(f"<ii{len(numbers)}d", len(spectra), len(axis), *numbers))


def test_instrument_runs_use_the_latest_delivery(spark, tables_dir):
    write_tables(spark, tables_dir, instrument_files=[
        (1, 1, "/x/s10.spa", binary([1000.05, 1000.15], [1, 2]), ts(0)),
        (2, 1, "/x/s2.SPA", binary([1000.15, NAN], [NAN, 9], [5, 5]), ts(0)),
        (3, 1, "/x/s10.spa", binary([1000.05, 1000.15], [8, 8]), ts(-5)),
        (4, 1, "/x/cut.spa", bytearray(b"short"), ts(0)),
        (5, 1, "/x/all.srs", binary([1000.05], [1]), ts(0)),
        (6, 2, "/x/twice.spa", binary([1000.02, 1000.07], [1, 2]), ts(0)),
    ])
    cells = [(0, "/x/s2.SPA", 10000, None), (0, "/x/s2.SPA", 10001, None),
             (1, "/x/s10.spa", 10000, 1.0), (1, "/x/s10.spa", 10001, 2.0)]
    assert_same_rows(IJ.combine_instrument_runs(spark, tables_dir), [
        dict(run_id=1, spectrum_idx=i, path=p, row_key=k, wavenumber=k / 10, intensity=v) for i, p, k, v in cells])
    IJ.write_combined_instruments(spark, tables_dir, f"{tables_dir}/out")
    rejects = spark.read.parquet(f"{tables_dir}/out/rejects").collect()
    assert {(r.file_id, r.reason) for r in rejects} == {(4, "unreadable"), (6, "shared bin in run")}
    lines = [r.value for r in spark.read.text(f"{tables_dir}/out/matrices/run_id=1").collect()]
    assert lines == ["Wavenumber,/x/s2.SPA,/x/s10.spa", "1000.0,,1.0", "1000.1,,2.0"]


def test_series_differences_flip_and_label(spark, tables_dir):
    series = binary([10.0, 20.0], [1, 2], [5, NAN])
    write_tables(spark, tables_dir, runs=[
        run_row(1, total_s=0.5), run_row(2, total_s=0.5, rapid_scan=True, background_idx=1),
        run_row(3, total_s=0.0), run_row(4, total_s=1.0, background_idx=2),
    ], instrument_files=[(i, i, f"/x/{i}.srs", series, ts(0)) for i in range(1, 6)]
        + [(6, 1, "/x/6.srs", bytearray(b""), ts(0))])
    want = {(1, 0): [0.0, 0.0], (1, 1): [None, 4.0], (2, 0): [-4.0, None], (2, 1): [0.0, None]}
    assert_same_rows(IJ.series_time_differences(spark, tables_dir), [
        dict(file_id=f, run_id=f, spectrum_idx=i, label=("0.125s", "0.375s")[i], row_key=j,
             wavenumber=(10.0, 20.0)[j], intensity=v) for (f, i), values in want.items() for j, v in enumerate(values)])
    IJ.write_series_differences(spark, tables_dir, f"{tables_dir}/out")
    rejects = {r.file_id: r.reason for r in spark.read.parquet(f"{tables_dir}/out/rejects").collect()}
    assert set(rejects) == {3, 4, 5, 6}
    assert rejects[4] == "background position out of range"


def test_strongest_changes_take_the_earlier_line_of_a_tie(spark, tables_dir):
    write_tables(spark, tables_dir, runs=[run_row(1, background_idx=1), run_row(2, background_idx=7)], matrix_lines=[
        *matrix(1, 1, "W,a,b,c\n10,3,1,\n20,5,3,nan\n30,1,4,\n40,9,,1\n"),
        *matrix(2, 2, "W,a\n10,1"), *matrix(3, 99, "W,a,b\n10,1,0.5")])
    rows = [(1, 0, "a", 2.0, 10.0, -3.0, 30.0), (1, 1, "b", 0.0, 10.0, 0.0, 10.0), (1, 2, "c", *[None] * 4),
            (3, 0, "a", 0.0, 10.0, 0.0, 10.0), (3, 1, "b", -0.5, 10.0, -0.5, 10.0)]
    columns = ["matrix_id", "spectrum_idx", "label", "max_change", "max_wavenumber", "min_change", "min_wavenumber"]
    assert_same_rows(MJ.strongest_band_changes(spark, tables_dir), [dict(zip(columns, r)) for r in rows])


def test_few_cells_are_left_to_find_the_extremes(spark):
    r = random.Random(4)
    choices = lambda i: {1: [None, NAN, -math.inf], 2: [None], 3: [None, -math.inf]}.get(i, [None, r.randrange(50) / 2])
    lines = [(m, 1, n, float(n), [r.choice(choices(i)) for i in range(4 + m)]) for m in range(2) for n in range(1, 400)]
    wide = spark.createDataFrame(lines, "matrix_id long, run_id long, line_no int, wavenumber double, cells array<double>")
    place = lambda v: F.struct(v.alias("v"), (-F.col("line_no")).alias("n"), "wavenumber")
    found = lambda rows: sorted(map(repr, unpivot(rows.coalesce(1), with_labels=False).filter("intensity is not null").groupBy(
        "matrix_id", "spectrum_idx").agg(F.max(place(F.col("intensity"))), F.max(place(-F.col("intensity")))).collect()))
    few = extreme_cells(wide.coalesce(1))
    assert found(few) == found(wide)
    batches = -(-len(lines) // int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")))
    assert unpivot(few, with_labels=False).filter("intensity is not null").count() <= 2 * 9 * batches


def test_shared_bins_are_counted_without_their_means(spark, tables_dir):
    r = random.Random(5)
    values = [None if r.random() < 0.1 else r.randrange(-400, 400) / 16 for _ in range(300)]
    points = spark.createDataFrame([([(x,) for x in values],), ([(1.0,), (2.0,)],), (None,)], "p array<struct<wavenumber double>>")
    want = {k: n for k, n in Counter(math.floor(x // 0.1) for x in values if x is not None).items() if n > 1}
    got = [tuple(x) for x in points.select(F.inline(shared_bins(F.col("p")))).collect()]
    assert got == sorted(want.items())
    write_tables(spark, tables_dir, spectrum_files=[])
    plan = SJ.shared_bin_conflicts(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "mean" not in plan


def test_potentials_follow_each_files_own_time(spark, tables_dir):
    # Hold 2 s at 0 V, then 0 -> 1 -> -1 -> 0 V; the last leg takes as long as the first.
    names = ["a t=1.csv", "b t = 2.5.csv", "c t=4.csv", "d t=5.5.csv", "e t=6.5.csv", "static t=3.csv", "none.csv"]
    write_tables(spark, tables_dir, sweep_settings=[(1, 1, ts(0), " CV", 2.0, 0.0, 1.0, -1.0, None, 1.0, 1)],
                 spectrum_files=[spectrum_file(i, r, n, "") for r, i0 in ((1, 0), (2, 10)) for i, n in enumerate(names, i0)])
    got = {r.file_name[0]: r.potential for r in RJ.potentials_at_file_times(spark, tables_dir).collect()}
    assert got == {"a": 0.0, "b": 0.5, "c": 0.0, "d": -0.5, "e": 0.5}


def test_run_report_names_what_was_not_done(spark, tables_dir):
    good, twice = "1000.05,1\n", "1000.02,1\n1000.07,2\n"
    write_tables(spark, tables_dir, runs=[
        run_row(1), run_row(2), run_row(3, background_idx=1), run_row(4, skip_every=-1),
        run_row(5, crop_start=1.0), run_row(6, kind=" CV", crop_stop=1.0), run_row(7, kind="Time"), run_row(8),
    ], sweep_settings=[(1, 6, ts(0), "cv", 2.0, 0.0, 1.0, -1.0, None, 1.0, 1)],
        spectrum_files=[spectrum_file(i, i, "a.csv", twice if i == 2 else good) for i in range(2, 9)])
    got = {r.run_id: [r.left_out, r.uncorrected, r.unthinned, r.uncropped]
           for r in RJ.process_all_runs_rejects(spark, tables_dir).collect()}
    assert got == {1: [True, False, False, False], 2: [True, False, False, False], 3: [False, True, False, False],
                   4: [False, False, True, False], 5: [False, False, False, True], 7: [True, False, False, False]}


def test_combined_matrix_lines(spark, tables_dir):
    write_tables(spark, tables_dir, spectrum_files=[
        spectrum_file(1, 1, "s10.csv", "1000.05,0.0004\n"), spectrum_file(2, 1, 's2,"x".csv', "1000.15,2\n1000.05,nan")])
    lines = SJ.combined_matrix_lines(spark, tables_dir).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [
        (0, 'Wavenumber,"s2,""x"".csv",s10.csv'), (1, "1000.0,,0.0004"), (2, "1000.1,2.0,")]
