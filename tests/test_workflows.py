"""Aligned spectra and the run workflows on small invented runs, with results worked out by hand."""

import bisect
import random
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from spectraflow.functions.arrays import bitmap_values, first_where, let
from spectraflow.operators.combine import combine_series
from spectraflow.plans import matrix_jobs, run_jobs, spectrum_jobs
from spectraflow.sinks import files as sinks
from spectraflow.sources import instruments, spectrum_files
from tables import matrix, run_row, spectrum_file, ts, write_tables

# One sweep from 0 V to 1 V and back at 0.1 V/s: 20 seconds.
SWEEP = (1, 1, ts(0), "cv", 0.0, 0.0, 1.0, 0.0, None, 0.1, 1)


@pytest.fixture()
def lab(spark, tables_dir):
    """A time-stamped run; its second file lacks the second bin."""
    contents = {"x t=1 s.csv": "1000.05,1\n1000.15,2\n", "x t=2 s.csv": "1000.05,4\n",
                "x t=4 s.csv": "1000.05,9\n1000.15,7\n", "x t=11 s.csv": "1000.05,5\n1000.15,5\n",
                "STATIC t=3 s.csv": "1000.05,8\n"}
    return write_tables(
        spark, tables_dir, sweep_settings=[SWEEP],
        runs=[run_row(1, kind=" Time", ref_s=1.0, background_idx=2, crop_start=0.9, crop_stop=5.0)],
        spectrum_files=[spectrum_file(i, 1, name, text) for i, (name, text) in enumerate(contents.items())])


def test_bitmaps_give_their_numbers_back(spark):
    r = random.Random(1)
    keys = {r.randrange(-70_000, 70_000) for _ in range(500)} | {0, 1, 32_767, 32_768, 32_769, -32_767, -32_768, 10 ** 9}
    frame = spark.createDataFrame([(k,) for k in keys], "k long")
    bits = frame.groupBy(F.bitmap_bucket_number("k").alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("k")).alias("bits"))
    assert sorted(x.k for x in bits.select(F.explode(bitmap_values(F.col("b"), F.col("bits"))).alias("k")).collect()) == sorted(keys)


def test_wide_lines_over_several_blocks(spark):
    """Three files over 150 bins, one of them with gaps and exponents; lines come in order."""
    values = {"s2.csv": lambda k: k / 8, "s10.csv": lambda k: None if k % 3 else -1.5e-7 * k, 'a,"b".csv': lambda k: k * 2e9}
    files = [spectrum_file(i, 1, name, "".join(f"{900 + k / 10 + 0.05:.2f},{v(k):.12f}\n" for k in range(150) if v(k) is not None))
             for i, (name, v) in enumerate(values.items())]
    frame = spark.createDataFrame(files, "file_id long, run_id long, folder string, file_name string, content string, "
                                         "uploaded_at timestamp")
    lines = [r.line for r in sinks.aligned_lines(combine_series(frame).aligned).orderBy("line_no").collect()]
    order = ['a,"b".csv', "s2.csv", "s10.csv"]
    assert lines[0] == 'Wavenumber,"a,""b"".csv",s2.csv,s10.csv' and len(lines) == 151
    for k, line in enumerate(lines[1:]):
        assert "E" not in line
        assert [float(x) if x else None for x in line.split(",")] == [
            (9000 + k) / 10] + [v and float(f"{v:.12f}") for v in (values[name](k) for name in order)]


def test_time_run_is_corrected_and_cropped(spark, lab):
    rows = {(r.label, r.axis_value, r.source_file, r.row_key): r.intensity
            for r in run_jobs.process_all_runs(spark, lab).collect()}
    assert rows == {("1.000s", 1.0, "x t=2 s.csv", 10000): -5.0, ("1.000s", 1.0, "x t=2 s.csv", 10001): None,
                    ("3.000s", 3.0, "x t=4 s.csv", 10000): 0.0, ("3.000s", 3.0, "x t=4 s.csv", 10001): 0.0}


def test_time_labels_are_shifted_and_cropped(spark, lab):
    rows = {(r.label, r.old_label, r.spectrum_idx, r.row_key): r.intensity
            for r in run_jobs.time_resolved_shift_crop(spark, lab).collect()}
    assert rows == {("1.000s", "2.00", 1, 10000): 4.0, ("1.000s", "2.00", 1, 10001): None,
                    ("3.000s", "4.00", 2, 10000): 9.0, ("3.000s", "4.00", 2, 10001): 7.0}


def test_time_files_take_sweep_potentials(spark, lab):
    rows = {(r.spectrum_idx, r.label, r.time_label): r.intensity
            for r in run_jobs.cv_labelled_time_runs(spark, lab).filter("row_key = 10000").collect()}
    assert rows == {(0, "0.0000 V", "1.00"): 1.0, (1, "0.5000 V", "2.00"): 4.0,
                    (2, "1.0000 V", "4.00"): 9.0, (3, "0.5000 V", "11.00"): 5.0}


def test_thinning_to_a_chosen_step(spark, tables_dir):
    """Potentials 0.00 to 1.00 and back in steps of 0.02; a step of 0.5 keeps few of them."""
    volts = [i / 50 for i in range(51)] + [i / 50 for i in range(49, -1, -1)]
    text = ",".join(["Wavenumber", *(f"{v:.4f} V" for v in volts)]) + "\n1000.0" + ",1" * len(volts)
    folder = write_tables(spark, tables_dir, runs=[run_row(1)], sweep_settings=[SWEEP],
                          matrices=[(1, 1, "/lab/m.csv", ts(0))], matrix_lines=matrix(1, 1, text))
    job = matrix_jobs.thin_matrices_cv
    kept = {r.spectrum_idx for r in job(spark, folder, step=0.5, tol_pos=0.03, tol_neg=0.001).collect()}
    # Ends; 0 V matches 0.00 and 0.02, 0.5 V matches 0.50 and 0.52, 1 V matches 1.00.
    assert kept == {0, 100, 25, 75, 50}
    with pytest.raises(ValueError):
        job(spark, folder, step=0.0)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    matrix_jobs.write_thinned_cv(spark, folder, f"{out}/thinned", 0.5, 0.03, 0.001)
    written = spark.read.text(f"{out}/thinned/matrices").collect()
    assert [r.value for r in written] == ["Wavenumber,0.0000 V,0.5000 V,1.0000 V,0.5000 V,0.0000 V", "1000.0,1,1,1,1,1"]
    assert spark.read.parquet(f"{out}/thinned/rejects").count() == 0


def test_damaged_headers_are_found_without_decoding(spark, data_root, tables_dir):
    """Invented contents: none, cut off, negative and huge counts, wrong length; reasons are those of the decoder."""
    whole = struct.pack("<ii3d", 2, 1, 1000.0, 0.5, 0.6)
    contents = [whole, None, b"", whole[:7], struct.pack("<ii", -2, 1), struct.pack("<ii", 2, -1), whole[:-1], whole + b"x",
                struct.pack("<ii", 2 ** 31 - 1, 2 ** 31 - 1), struct.pack("<ii", 0, 4)]
    folder = write_tables(spark, tables_dir, instrument_files=[
        (i, 1, f"/lab/{i}.{kind}", bytearray(c) if c is not None else None, ts(0)) for i, (c, kind) in enumerate(
            zip(contents + [b""], ["SPA", "srs"] * 5 + ["txt"]))])
    for tables in (folder, f"{data_root}/sf0.01"):
        files = spark.read.parquet(f"{tables}/instrument_files.parquet")
        found = sorted(map(tuple, instruments.header_rejects(files).collect()))
        assert found == sorted(map(tuple, instruments.rejects(instruments.decode(files)).collect()))
        assert len(found) == 9 or tables != folder


def test_binary_search(spark):
    values = [1.0, 1.0, 2.5, 4.0, 4.0, 9.0]
    frame = spark.createDataFrame([(values[:n], x) for n in range(7) for x in (0.0, 1.0, 2.0, 4.0, 9.5)], "v array<double>, x double")
    at = frame.select("v", "x", let(F.struct("v", "x"), lambda b: first_where(b["v"], lambda v: v >= b["x"])).alias("at"))
    for r in at.collect():
        assert r["at"] == bisect.bisect_left(r.v, r.x)


def test_band_areas_and_files_without(spark, tables_dir):
    """Bands 1000 to 1050 and 1050 to 1100; the second file repeats a wavenumber and has one point in the second band."""
    files = [spectrum_file(1, 1, "a t=5.csv", "1000,1\n1010,3\n1049,3\n1060,2\n1070,4\n"),
             spectrum_file(2, 1, "a t=7.csv", "1010,2\n1000,4\n1000,6\n1010,nan\n1055,9\n"),
             spectrum_file(3, 1, "a.csv", "1000,1\n1010,3\n"), spectrum_file(4, 1, "Static t=1.csv", "1000,1\n1010,3\n"),
             spectrum_file(5, 1, "a t=9.csv", "1000,1\n"), spectrum_file(6, 1, "a t=8.csv", None)]
    out = f"{tables_dir}/bands"
    spectrum_jobs.write_band_areas(spark, write_tables(spark, tables_dir, spectrum_files=files), out)
    areas = {(r.file_id, r.band_start): (r.area, r.change) for r in spark.read.parquet(f"{out}/areas").collect()}
    assert areas == {(1, 1000.0): (137.0, 0.0), (1, 1050.0): (30.0, 0.0), (2, 1000.0): (35.0, -102.0)}
    rejects = {r.file_id: r.reason for r in spark.read.parquet(f"{out}/rejects").collect()}
    assert rejects == {3: "no time", 4: "static", 5: "no band with two points", 6: "unreadable"}


def test_series_take_sweep_potentials(spark, tables_dir):
    """Invented series: run 1 has a sweep and needs its intensities reversed, run 2 has neither."""
    series = bytearray(struct.pack("<ii2d", 2, 2, 900.0, 901.0) + struct.pack("<4d", 1.0, 2.0, 3.0, 4.0))
    folder = write_tables(
        spark, tables_dir, runs=[run_row(1), run_row(2, rapid_scan=True)], sweep_settings=[SWEEP],
        instrument_files=[(10 * i, i, f"/lab/{i}.srs", series, ts(0)) for i in (1, 2)])
    rows = {tuple(r) for r in run_jobs.series_to_cv_matrix(spark, folder).collect()}
    assert rows == {
        (10, 1, 0, "0.0000 V", 0.0, 0, 900.0, 2.0), (10, 1, 0, "0.0000 V", 0.0, 1, 901.0, 1.0),
        (10, 1, 1, "1.0000 V", 1.0, 0, 900.0, 4.0), (10, 1, 1, "1.0000 V", 1.0, 1, 901.0, 3.0),
        (20, 2, 0, "Spectrum 1", None, 0, 900.0, 1.0), (20, 2, 0, "Spectrum 1", None, 1, 901.0, 2.0),
        (20, 2, 1, "Spectrum 2", None, 0, 900.0, 3.0), (20, 2, 1, "Spectrum 2", None, 1, 901.0, 4.0)}


def test_differences_of_every_third_spectrum(spark, tables_dir):
    """Five spectra over the sweep; positions 0, 3 and the last stay.  Run 2 has no sweep."""
    text = "Wavenumber,a,b,c,d,e\n1000.0,1,2,3,5,9\n1001.0,1,2\n1002.0,,2,3,5,9\n"
    folder = write_tables(spark, tables_dir, runs=[run_row(1), run_row(2)], sweep_settings=[SWEEP],
                          matrices=[(i, i, f"/lab/{i}.csv", ts(0)) for i in (1, 2)],
                          matrix_lines=matrix(1, 1, text) + matrix(2, 2, text))
    found = matrix_jobs.cv_difference_spectra(spark, folder)
    kept = [(0, "0.0000 V"), (3, "0.8000 V"), (4, "0.4000 V")]
    values = {1: (0.0, 4.0, 8.0), 2: (0.0, None, None), 3: (None, None, None)}
    assert {tuple(r) for r in found.collect()} == {
        (1, i, label, line, 999.0 + line, cells[at]) for line, cells in values.items() for at, (i, label) in enumerate(kept)}


def test_first_data_line_is_the_parsed_one(spark):
    """Invented file starts: blank lines, headers in any place, spaces, no line end, no text."""
    texts = [None, "", " \r\n\n", "1,2", " 1,2 \r\n3,4", "\n\r\n  Wavenumbers,Absorbance\r\n\n 5,6\n", "X,Y\n7,8",
             "cm^-1,A.U.", "cm^-1,A.U.\n \n", "1,2\ncm^-1,A.U.", "absorbance\nabsorbance\n1,2", "\t1,2\n3", "1,2,3\r\r\n"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, content string")
    rows = spectrum_files.parse_content(frame).select(
        "content", F.col("parsed.first_data_line").alias("parsed"), spectrum_files.first_data_line(F.col("content")).alias("first"))
    for r in rows.collect():
        assert (r.first or None) == r.parsed and (r.first is None) == (r.content is None), r.content
