"""Hand-derived cases for every job family, on small tables built here."""

import struct

import pytest

from conftest import assert_same_rows
from spectraflow.plans import instrument_jobs as IJ
from spectraflow.plans import matrix_jobs as MJ
from spectraflow.plans import spectrum_jobs as SJ
from tables import matrix, run_row, spectrum_file, write_tables

# ---------------------------------------------------------------- folder of spectra


@pytest.fixture()
def folder_tables(spark, tables_dir):
    files = [
        spectrum_file(1, 1, "s1.csv", "Wavenumbers,Absorbance\n1000.04,1\n1000.14,2\n1000.24,3"),
        spectrum_file(2, 1, "s2.CSV", "1000.06,10\r\n1000.16,20\r\n1000.36,40\r\n"),
        spectrum_file(3, 1, "s10.csv", "1000.12,200\n1000.22,300"),
        spectrum_file(4, 1, "notes.txt", "anything at all"),
        # an older upload of s10.csv, replaced by file 3
        spectrum_file(5, 1, "s10.csv", "1000.12,999\n", minutes=-10),
        # run 2 has a file with two points in one bin
        spectrum_file(6, 2, "a.csv", "1000.02,1\n1000.07,3\n1000.15,5"),
        spectrum_file(7, 2, "b.csv", "1000.05,7\n"),
        # run 3: unreadable and junk-only files
        spectrum_file(8, 3, "bad.csv", None),
        spectrum_file(9, 3, "junk.csv", "Wavenumber,Intensity\nn/a,n/a\n\n,0.1"),
        spectrum_file(10, 3, "ok.csv", "cm^-1,A.U.\n1000.05, nan\n1000.15,NaN"),
    ]
    files.append(files[0])  # an identical repeated delivery
    return write_tables(spark, tables_dir, spectrum_files=files)


def test_combine_aligns_on_grid_in_natural_order(spark, folder_tables):
    df = SJ.combine_spectrum_folders(spark, folder_tables).filter("run_id = 1")
    cells = {0: {10000: 1, 10001: 2, 10002: 3}, 1: {10000: 10, 10001: 20, 10003: 40}, 2: {10001: 200, 10002: 300}}
    names = {0: "s1.csv", 1: "s2.CSV", 2: "s10.csv"}
    want = [dict(run_id=1, spectrum_idx=i, source_file=names[i], row_key=k, wavenumber=k / 10,
                 intensity=cells[i].get(k)) for i in range(3) for k in (10000, 10001, 10002, 10003)]
    assert_same_rows(df, want)


def test_combine_leaves_out_runs_with_shared_bins(spark, folder_tables):
    assert SJ.combine_spectrum_folders(spark, folder_tables).filter("run_id = 2").count() == 0
    rej = {(r.file_id, r.reason) for r in SJ.combine_rejects(spark, folder_tables).collect()}
    assert rej == {(6, "shared bin in run"), (7, "shared bin in run"), (8, "unreadable"), (9, "no points")}


def test_shared_bin_first_and_mean(spark, folder_tables):
    first = SJ.combine_spectrum_folders_first(spark, folder_tables).filter("run_id = 2 and row_key = 10000")
    mean = SJ.combine_spectrum_folders_mean(spark, folder_tables).filter("run_id = 2 and row_key = 10000")
    assert {r.source_file: r.intensity for r in first.collect()} == {"a.csv": 1.0, "b.csv": 7.0}
    assert {r.source_file: r.intensity for r in mean.collect()} == {"a.csv": 2.0, "b.csv": 7.0}
    conflicts = SJ.shared_bin_conflicts(spark, folder_tables).collect()
    assert [(r.file_id, r.row_key, r.n_points) for r in conflicts] == [(6, 10000, 2)]


def test_points_and_rejects(spark, folder_tables):
    pts = SJ.spectrum_file_points(spark, folder_tables).filter("run_id = 3")
    assert_same_rows(pts, [dict(run_id=3, file_id=10, file_name="ok.csv", row_key=1, wavenumber=1000.05, intensity=None),
                           dict(run_id=3, file_id=10, file_name="ok.csv", row_key=2, wavenumber=1000.15, intensity=None)])
    rej = SJ.spectrum_file_rejects(spark, folder_tables).filter("run_id = 3")
    assert_same_rows(rej, [
        dict(run_id=3, file_id=8, file_name="bad.csv", line_no=None, reason="unreadable", line=None),
        dict(run_id=3, file_id=9, file_name="junk.csv", line_no=None, reason="no points", line=None),
        dict(run_id=3, file_id=9, file_name="junk.csv", line_no=0, reason="not a point", line="Wavenumber,Intensity"),
        dict(run_id=3, file_id=9, file_name="junk.csv", line_no=1, reason="not a point", line="n/a,n/a"),
        dict(run_id=3, file_id=9, file_name="junk.csv", line_no=3, reason="not a point", line=",0.1"),
    ])


def test_headers_uploads_and_duplicates(spark, folder_tables):
    hdr = {r.file_id: r.has_header for r in SJ.detect_file_headers(spark, folder_tables).collect()}
    assert hdr[1] and hdr[10] and not hdr[2] and not hdr[8] and not hdr[9]
    up = SJ.latest_spectrum_uploads(spark, folder_tables).filter("file_name = 's10.csv'").collect()
    assert [(r.file_id, r.n_uploads) for r in up] == [(3, 2)]
    order = SJ.natural_file_order(spark, folder_tables).filter("run_id = 1").orderBy("spectrum_idx").collect()
    assert [r.file_name for r in order] == ["s1.csv", "s2.CSV", "s10.csv"]


# ---------------------------------------------------------------- time-resolved folder


@pytest.fixture()
def time_tables(spark, tables_dir):
    body = "1000.05,1\n1000.15,2"
    files = [
        spectrum_file(1, 1, "a t = 0.25 s.csv", body),
        spectrum_file(2, 1, "a t=0.251 s.csv", body),
        spectrum_file(3, 1, "a t=1.5.csv", body),
        spectrum_file(4, 1, "a t=2.csv", body),
        spectrum_file(5, 1, "a t=10 s.csv", body),
        spectrum_file(6, 1, "STATIC t=3 s.csv", body),
        spectrum_file(7, 1, "blank.csv", body),
        spectrum_file(8, 1, "a t=-1 s.csv", body),
        spectrum_file(9, 1, "a t=4 s.csv", "1000.05\n1000.15"),
        spectrum_file(10, 1, "a t=5 s.csv", "1000.05,1,2\n"),
        spectrum_file(11, 1, "a t=6 s.csv", "Wavenumbers,Absorbance\n\n"),
    ]
    return write_tables(spark, tables_dir, spectrum_files=files)


def test_time_order_and_labels(spark, time_tables):
    rows = SJ.time_file_order(spark, time_tables).orderBy("spectrum_idx").collect()
    got = [(r.file_name, r.label) for r in rows if r.file_id in (1, 2, 3, 4, 5)]
    assert got == [("a t = 0.25 s.csv", "0.25"), ("a t=0.251 s.csv", "0.25"), ("a t=1.5.csv", "1.50"),
                   ("a t=2.csv", "2.00"), ("a t=10 s.csv", "10.00")]
    combined = SJ.combine_time_resolved_folders(spark, time_tables)
    labels = sorted({(r.spectrum_idx, r.label) for r in combined.collect()})
    assert labels == [(0, "0.25"), (1, "0.25"), (2, "1.50"), (3, "2.00"), (4, "10.00")]


def test_time_rejects(spark, time_tables):
    rej = {r.file_name: r.reason for r in SJ.time_file_rejects(spark, time_tables).collect()}
    assert rej == {"STATIC t=3 s.csv": "static", "blank.csv": "no time", "a t=-1 s.csv": "no time",
                   "a t=4 s.csv": "too few columns", "a t=5 s.csv": "too many columns",
                   "a t=6 s.csv": "unreadable"}
    times = {r.file_name: r.file_time for r in SJ.parse_file_times(spark, time_tables).collect()}
    assert times["a t = 0.25 s.csv"] == 0.25 and times["a t=1.5.csv"] == 1.5 and times["a t=-1 s.csv"] is None


# ---------------------------------------------------------------- wide matrices

F3 = ("Wavenumber,0.0000 V,0.5000 V,1.0000 V,0.5000 V\r\n1000.2,1,2,4,8\r\n1000.1,,3,5,7\r\n"
      "1000.0,2,,6,1\r\n")


@pytest.fixture()
def matrix_tables(spark, tables_dir):
    lines = matrix(1, 1, F3.replace("\r\n", "\n").rstrip("\n").replace("\n", "\r\n")) + \
        matrix(2, 2, 'Wavenumber,"dry, air.csv","q""x",dark\n1000.2,1,2,3')
    runs = [run_row(1, background_idx=None, skip_every=2), run_row(2, background_idx=2)]
    return write_tables(spark, tables_dir, matrix_lines=lines, runs=runs)


def test_matrix_labels_keep_quotes_and_repeats(spark, matrix_tables):
    labels = [(r.matrix_id, r.spectrum_idx, r.label) for r in
              MJ.matrix_labels(spark, matrix_tables).orderBy("matrix_id", "spectrum_idx").collect()]
    assert labels == [(1, 0, "0.0000 V"), (1, 1, "0.5000 V"), (1, 2, "1.0000 V"), (1, 3, "0.5000 V"),
                      (2, 0, "dry, air.csv"), (2, 1, 'q"x'), (2, 2, "dark")]


def test_background_subtraction(spark, matrix_tables):
    df = MJ.subtract_background_matrices(spark, matrix_tables).filter("matrix_id = 1")
    expected = {1: [0, 1, 3, 7], 2: [None, None, None, None], 3: [0, None, 4, -1]}
    wn = {1: 1000.2, 2: 1000.1, 3: 1000.0}
    want = [dict(matrix_id=1, spectrum_idx=i, line_no=ln, wavenumber=wn[ln], intensity=v)
            for ln, vals in expected.items() for i, v in enumerate(vals)]
    assert_same_rows(df, want)
    zero = {(r.line_no, r.spectrum_idx): r.intensity
            for r in MJ.subtract_background_zero_fill(spark, matrix_tables).filter("matrix_id = 1").collect()}
    assert zero[(2, 0)] == 0.0 and zero[(2, 1)] is None
    by_label = {(r.line_no, r.spectrum_idx): r.intensity for r in
                MJ.subtract_background_by_label(spark, matrix_tables, "0.5000 V").collect()}
    assert by_label[(1, 0)] == -1.0 and by_label[(1, 3)] == 6.0 and by_label[(3, 0)] is None
    again = MJ.subtract_background_matrices(spark, matrix_tables)
    assert again.filter("matrix_id = 2").collect()[0].intensity == -2.0


def test_thin_sort_and_shape(spark, matrix_tables):
    kept = [r.spectrum_idx for r in MJ.thin_matrices_linear(spark, matrix_tables)
            .filter("matrix_id = 1").orderBy("spectrum_idx").collect()]
    assert kept == [0, 3]
    shape = {r.matrix_id: r for r in MJ.matrix_shape_check(spark, matrix_tables).collect()}
    assert (shape[1].n_labels, shape[1].n_data_lines, shape[1].empty_cells, shape[1].repeated_labels,
            shape[1].has_crlf) == (4, 3, 2, 1, True)
    srt = [(r.label, r.source_idx) for r in MJ.sort_matrix_columns(spark, matrix_tables)
           .filter("matrix_id = 1").orderBy("spectrum_idx").collect()]
    assert srt == [("0.0000 V", 0), ("0.5000 V", 1), ("0.5000 V", 3), ("1.0000 V", 2)]


def test_bins_of_exact_tenths(spark, tables_dir):
    folder = write_tables(spark, tables_dir, matrix_lines=matrix(1, 1, "Wavenumber,a\n1000.0,1\n1000.3,1\n1000.5,1"))
    fl = [r.bin_key for r in MJ.bin_wavenumbers(spark, folder).orderBy("line_no").collect()]
    de = [r.bin_key for r in MJ.bin_wavenumbers_decimal(spark, folder).orderBy("line_no").collect()]
    assert fl == [9999, 10002, 10004] and de == [10000, 10003, 10005]


# ---------------------------------------------------------------- binary instrument files


def encode(axis, spectra):
    body = struct.pack("<ii", len(spectra), len(axis)) + struct.pack(f"<{len(axis)}d", *axis)
    for s in spectra:
        body += struct.pack(f"<{len(s)}d", *s)
    return bytearray(body)


@pytest.fixture()
def instrument_tables(spark, tables_dir):
    good = encode([1002, 1001, 1000], [[1, 2, 3], [4, 5, 6]])
    files = [
        (1, 1, "/lab/one.spa", good, None),
        (2, 1, "/lab/series.SRS", good, None),
        (3, 2, "/lab/cut.srs", good[:-5], None),
        (4, 2, "/lab/empty.spa", bytearray(), None),
        (5, 2, "/lab/zero.spa", bytearray(struct.pack("<ii", 0, 3)), None),
        (6, 2, "/lab/other.bin", good, None),
    ]
    runs = [run_row(1, rapid_scan=None), run_row(2, rapid_scan=True)]
    return write_tables(spark, tables_dir, instrument_files=files, runs=runs)


def test_decode_single_and_series(spark, instrument_tables):
    spa = [(r.row_key, r.wavenumber, r.intensity) for r in
           IJ.convert_instrument_spectra(spark, instrument_tables).orderBy("row_key").collect()]
    assert spa == [(0, 1002.0, 1.0), (1, 1001.0, 2.0), (2, 1000.0, 3.0)]
    srs = IJ.convert_series_files(spark, instrument_tables).orderBy("spectrum_idx", "row_key").collect()
    assert [(r.label, r.intensity) for r in srs] == [("Spectrum 1", 1.0), ("Spectrum 1", 2.0), ("Spectrum 1", 3.0),
                                                    ("Spectrum 2", 4.0), ("Spectrum 2", 5.0), ("Spectrum 2", 6.0)]
    flipped = IJ.reverse_series_intensities(spark, instrument_tables).orderBy("spectrum_idx", "row_key").collect()
    assert [r.intensity for r in flipped] == [3.0, 2.0, 1.0, 6.0, 5.0, 4.0]
    assert [r.wavenumber for r in flipped][:3] == [1002.0, 1001.0, 1000.0]


def test_rejects_and_exports(spark, instrument_tables):
    rej = {r.file_id for r in IJ.instrument_file_rejects(spark, instrument_tables).collect()}
    assert rej == {3, 4, 5}
    lines = [r.line for r in IJ.export_series_matrices(spark, instrument_tables).orderBy("line_no").collect()]
    assert lines[0] == "Wavenumber,Spectrum 1,Spectrum 2"
    assert [[float(x) for x in ln.split(",")] for ln in lines[1:]] == [[1002, 1, 4], [1001, 2, 5], [1000, 3, 6]]
    csv = [r.line for r in IJ.export_spectrum_csvs(spark, instrument_tables).orderBy("line_no").collect()]
    assert "wavenumbers" in csv[0].lower() and len(csv) == 4


def test_series_labelled_with_cv_potentials(spark, tables_dir):
    from spectraflow.plans import run_jobs as RJ
    from tables import ts

    files = [(1, 1, "/lab/cv.srs", encode([1001, 1000], [[1, 2], [3, 4], [5, 6], [7, 8]]), None),
             (2, 2, "/lab/plain.srs", encode([1001, 1000], [[1, 2]]), None)]
    runs = [run_row(1, rapid_scan=False), run_row(2, rapid_scan=True)]
    settings = [(1, 1, ts(0), "cv", 0.0, 0.0, 1.0, 0.0, None, 0.5, 1)]
    folder = write_tables(spark, tables_dir, instrument_files=files, runs=runs, sweep_settings=settings)
    rows = RJ.series_to_cv_matrix(spark, folder).orderBy("file_id", "spectrum_idx", "row_key").collect()
    cv = [(r.label, r.row_key, r.intensity) for r in rows if r.file_id == 1]
    assert [x[0] for x in cv[::2]] == ["0.0000 V", "0.5000 V", "1.0000 V", "0.5000 V"]
    assert [x[2] for x in cv[:2]] == [2.0, 1.0]  # flipped: not a rapid scan
    plain = [(r.label, r.axis_value, r.intensity) for r in rows if r.file_id == 2]
    assert plain == [("Spectrum 1", None, 1.0), ("Spectrum 1", None, 2.0)]
