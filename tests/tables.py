"""Build small lab tables for tests, with the production schemas.

All rows built here (runs, file names, spectra, settings) are made up for
the tests.
"""

import datetime as dt

SCHEMAS = {
    "runs": "run_id long, folder string, kind string, started_at timestamp, total_s double, ref_s double, "
            "rapid_scan boolean, background_idx int, skip_every int, crop_start double, crop_stop double, "
            "notes string",
    "sweep_settings": "setting_id long, run_id long, entered_at timestamp, sweep string, t_eq double, "
                      "e_begin double, e_vertex1 double, e_vertex2 double, e_end double, scan_rate double, "
                      "n_scans long",
    "spectrum_files": "file_id long, run_id long, folder string, file_name string, content string, "
                      "uploaded_at timestamp",
    "matrices": "matrix_id long, run_id long, path string, written_at timestamp",
    "matrix_lines": "matrix_id long, run_id long, line_no int, line string",
    "instrument_files": "file_id long, run_id long, path string, content binary, modified_at timestamp",
}

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def ts(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def run_row(run_id, kind=None, total_s=None, ref_s=None, rapid_scan=None, background_idx=None,
            skip_every=None, crop_start=None, crop_stop=None):
    return (run_id, f"/lab/run{run_id}", kind, T0, total_s, ref_s, rapid_scan, background_idx, skip_every,
            crop_start, crop_stop, None)


def write_tables(spark, folder, **tables):
    """Write every table (missing ones empty) as ``folder/<name>.parquet``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def matrix(matrix_id, run_id, text):
    """``matrix_lines`` rows from a file's text (split at line feeds)."""
    return [(matrix_id, run_id, i, line) for i, line in enumerate(text.split("\n"))]


def spectrum_file(file_id, run_id, name, content, minutes=0.0):
    return (file_id, run_id, f"/lab/run{run_id}", name, content, ts(minutes))
