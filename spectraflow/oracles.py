"""Reference SQL (DuckDB) of the jobs whose result plain SQL states exactly.

Each statement reads the raw tables registered as views under their table
names and returns the same rows as the job of the same name.  The SQL lives
beside each job; this module only collects it.
"""

from .plans import matrix_jobs, run_jobs, spectrum_jobs

ORACLES: dict[str, str] = {
    "sweep_settings_validation": run_jobs.SWEEP_SETTINGS_VALIDATION_SQL,
    "current_sweep_settings": run_jobs.CURRENT_SWEEP_SETTINGS_SQL,
    "run_catalog": run_jobs.RUN_CATALOG_SQL,
    "delivery_duplicates": run_jobs.DELIVERY_DUPLICATES_SQL,
    "latest_spectrum_uploads": spectrum_jobs.LATEST_SPECTRUM_UPLOADS_SQL,
    "detect_file_headers": spectrum_jobs.DETECT_FILE_HEADERS_SQL,
    "parse_file_times": spectrum_jobs.PARSE_FILE_TIMES_SQL,
    "band_area_traces": spectrum_jobs.BAND_AREA_TRACES_SQL,
    "matrix_labels": matrix_jobs.MATRIX_LABELS_SQL,
    "number_matrix_spectra": matrix_jobs.NUMBER_MATRIX_SPECTRA_SQL,
    "parse_potential_labels": matrix_jobs.PARSE_POTENTIAL_LABELS_SQL,
    "parse_first_labels": matrix_jobs.PARSE_FIRST_LABELS_SQL,
    "parse_trailing_labels": matrix_jobs.PARSE_TRAILING_LABELS_SQL,
    "matrix_axis_extent": matrix_jobs.MATRIX_AXIS_EXTENT_SQL,
    "thin_matrices_linear": matrix_jobs.THIN_MATRICES_LINEAR_SQL,
    "relabel_time_matrices": matrix_jobs.RELABEL_TIME_MATRICES_SQL,
    "relabel_time_matrices_start": matrix_jobs.RELABEL_TIME_MATRICES_START_SQL,
    "bin_wavenumbers": matrix_jobs.BIN_WAVENUMBERS_SQL,
    "bin_wavenumbers_decimal": matrix_jobs.BIN_WAVENUMBERS_DECIMAL_SQL,
}
