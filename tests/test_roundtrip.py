"""Writers read back by the folder readers: order, gaps and repeated labels survive."""

import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from spectraflow.operators import combine as C
from spectraflow.plans import instrument_jobs as IJ
from spectraflow.plans import matrix_jobs as MJ
from spectraflow.plans import spectrum_jobs as SJ
from spectraflow.sources import matrices as M
from spectraflow.sources import spectrum_files as SFILES
from spectraflow.sources.csv_folder import scan_spectrum_folder
from tables import matrix, spectrum_file, write_tables


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_combined_matrices_read_back(spark, sf001):
    out = f"{fresh()}/combined"
    SJ.write_combined(spark, sf001, out)
    back = M.matrix_points(M.scan_matrix_files(spark, f"{out}/matrices")
                           .withColumn("run_id", F.regexp_extract("path", r"run_id=(\d+)", 1).cast("long")))
    got = back.select("run_id", "spectrum_idx", "label", "wavenumber", "intensity").collect()
    want = SJ.combine_spectrum_folders(spark, sf001).select(
        "run_id", "spectrum_idx", F.col("source_file").alias("label"), "wavenumber", "intensity").collect()
    cols = ["run_id", "spectrum_idx", "label", "wavenumber", "intensity"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_relabelled_matrix_keeps_data_lines(spark, tables_dir):
    text = 'Wavenumber,a,"b, c",a\n1000.2,1,,3\n1000.1,4,5,6\n'
    folder = write_tables(spark, tables_dir, matrix_lines=matrix(1, 1, text))
    new = MJ.matrix_labels(spark, folder).withColumn("label", F.concat(F.col("label"), F.lit("!")))
    out = f"{fresh()}/relabelled"
    MJ.write_relabelled(spark, folder, new, out)
    written = spark.read.text(f"{out}/matrix_id=1", wholetext=True).first().value
    assert written == 'Wavenumber,a!,"b, c!",a!\n1000.2,1,,3\n1000.1,4,5,6\n'


def test_spectrum_csvs_read_back(spark, sf001):
    out = f"{fresh()}/spectra"
    IJ.write_spectrum_csvs(spark, sf001, out)
    files = scan_spectrum_folder(spark, f"{out}/spectra", recursive=True)
    pts = SFILES.file_points(SFILES.parsed_files(files)).select("wavenumber", "intensity")
    want = IJ.convert_instrument_spectra(spark, sf001).select("wavenumber", "intensity")
    assert rows_of(pts.collect(), pts.columns) == rows_of(want.collect(), want.columns)


def test_folder_scan_reads_time_names(spark):
    folder = fresh()
    for name, body in (("a t = 0.25 s.csv", "1000.05,1\n"), ("b t=2.csv", "1000.05,2\n"), ("notes.txt", "x")):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(body)
    files = scan_spectrum_folder(spark, folder)
    assert sorted(r.file_name for r in files.collect()) == ["a t = 0.25 s.csv", "b t=2.csv"]
    res = C.combine_time_resolved(files)
    assert sorted((r.spectrum_idx, r.label) for r in res.spectra.collect()) == [(0, "0.25"), (1, "2.00")]


def test_points_rewritten_for_changed_runs(spark, tables_dir):
    folder = write_tables(spark, tables_dir, spectrum_files=[
        spectrum_file(1, 1, "s1.csv", "1000.05,1\n", minutes=0),
        spectrum_file(2, 2, "s1.csv", "1000.05,2\n", minutes=0)])
    points = f"{fresh()}/points"
    SJ.write_points(spark, folder, points)
    later = write_tables(spark, fresh(), spectrum_files=[
        spectrum_file(1, 1, "s1.csv", "1000.05,1\n", minutes=0),
        spectrum_file(3, 1, "s1.csv", "1000.05,9\n", minutes=60),
        spectrum_file(2, 2, "s1.csv", "1000.05,2\n", minutes=0)])
    import datetime as dt
    SJ.replace_run_points(spark, later, f"{points}/points", cutoff=dt.datetime(2026, 5, 1, 12, 30))
    got = {(r.run_id, r.intensity) for r in spark.read.parquet(f"{points}/points").collect()}
    assert got == {(1, 9.0), (2, 2.0)}


def test_split_matrix_csvs_read_back(spark, tables_dir):
    text = "Wavenumber,a,a,b\n1000.2,1,,3\n1000.1,4,5,6\n"
    folder = write_tables(spark, tables_dir, matrix_lines=matrix(7, 1, text))
    out = f"{fresh()}/split"
    MJ.write_split_csvs(spark, folder, out)
    files = scan_spectrum_folder(spark, out, recursive=True)
    number = files.select("file_id", F.regexp_extract("folder", r"spectrum=(\d+)", 1).cast("int").alias("k"))
    pts = SFILES.file_points(SFILES.parsed_files(files)).join(number, "file_id")
    got = sorted((r.k, r.wavenumber, r.intensity) for r in pts.collect())
    # An empty cell is written as "1000.2," which the folder reader does not
    # count as a point, so NULL cells do not come back.
    assert got == [(1, 1000.1, 4.0), (1, 1000.2, 1.0), (2, 1000.1, 5.0), (3, 1000.1, 6.0), (3, 1000.2, 3.0)]


def test_settings_merge_and_quarantine(spark, sf001):
    from spectraflow.plans import run_jobs as RJ

    target = f"{fresh()}/settings"
    RJ.merge_current_settings(spark, sf001, target)
    RJ.merge_current_settings(spark, sf001, target)  # a replay changes nothing
    cols = ["run_id", "sweep", "setting_id"]
    got = spark.read.parquet(target).select(*cols).collect()
    want = RJ.current_sweep_settings(spark, sf001).select(*cols).collect()
    assert rows_of(got, cols) == rows_of(want, cols)
    bad = f"{fresh()}/bad"
    RJ.quarantine_invalid_settings(spark, sf001, bad)
    invalid = {r.setting_id for r in RJ.sweep_settings_validation(spark, sf001).collect() if not r.is_valid}
    assert {r.setting_id for r in spark.read.parquet(bad).collect()} == invalid


def test_cv_difference_matrices_read_back(spark, sf001):
    out = f"{fresh()}/cvdiff"
    MJ.write_cv_difference(spark, sf001, out)
    back = M.matrix_points(M.scan_matrix_files(spark, out))
    got = back.select("label", "wavenumber", "intensity").collect()
    want = MJ.cv_difference_spectra(spark, sf001).select("label", "wavenumber", "intensity").collect()
    assert rows_of(got, ["label", "wavenumber", "intensity"]) == rows_of(want, ["label", "wavenumber", "intensity"])


def test_small_values_empty_lines_and_stray_quotes_survive(spark, tables_dir):
    text = "Wavenumber,a,b\n1000.2,0.0004,-1.5e-7\n1.0e3,12345678.5,2e9\n"
    stray = 'Wavenumber,"x' + ",y" * 5000 + "\n1000.1,1\n"  # damaged on purpose: one quote is never closed
    folder = write_tables(spark, tables_dir, matrix_lines=matrix(7, 1, text) + matrix(8, 1, stray))
    out = f"{fresh()}/split"
    MJ.write_split_csvs(spark, folder, out)
    files = scan_spectrum_folder(spark, out, recursive=True).filter(F.col("folder").contains("matrix_id=7"))
    got = {(r.wavenumber, r.intensity) for r in SFILES.file_points(SFILES.parsed_files(files)).collect()}
    assert got == {(1000.2, 0.0004), (1000.2, -1.5e-7), (1000.0, 12345678.5), (1000.0, 2e9)}
    assert MJ.matrix_shape_check(spark, folder).count() > 0
    kept = spark.createDataFrame([(7, 0)], "matrix_id long, spectrum_idx long")
    MJ.write_selected(spark, folder, kept, f"{fresh()}/kept")


def test_run_without_points_keeps_no_old_rows(spark, tables_dir):
    folder = write_tables(spark, tables_dir, spectrum_files=[spectrum_file(1, 1, "s1.csv", "1000.05,1\n", minutes=0)])
    points = f"{fresh()}/points"
    SJ.write_points(spark, folder, points)
    later = write_tables(spark, fresh(), spectrum_files=[
        spectrum_file(1, 1, "s1.csv", "1000.05,1\n", minutes=0), spectrum_file(2, 1, "s1.csv", "junk", minutes=60)])
    SJ.replace_run_points(spark, later, f"{points}/points")
    assert spark.read.parquet(f"{points}/points").count() == 0
