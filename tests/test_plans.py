"""Physical plans: no cross products, no Python outside decoding, windows
partitioned, filters and column pruning at the Parquet scan."""

import re

import pytest

from spectraflow.plans import instrument_jobs, matrix_jobs, run_jobs, spectrum_jobs

JOBS = {
    "combine_spectrum_folders": spectrum_jobs.combine_spectrum_folders,
    "combine_time_resolved_folders": spectrum_jobs.combine_time_resolved_folders,
    "natural_file_order": spectrum_jobs.natural_file_order,
    "time_file_order": spectrum_jobs.time_file_order,
    "matrix_points": matrix_jobs.matrix_points,
    "subtract_background_matrices": matrix_jobs.subtract_background_matrices,
    "thin_matrices_cv": matrix_jobs.thin_matrices_cv,
    "match_voltage_grid": matrix_jobs.match_voltage_grid,
    "crop_matrices": matrix_jobs.crop_matrices,
    "cv_difference_spectra": matrix_jobs.cv_difference_spectra,
    "relabel_cv_matrices": matrix_jobs.relabel_cv_matrices,
    "current_sweep_settings": run_jobs.current_sweep_settings,
    "process_all_runs": run_jobs.process_all_runs,
    "convert_series_files": instrument_jobs.convert_series_files,
}


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf001, name):
    plan = physical(JOBS[name](spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if not name.startswith("convert_"):
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan), "unpartitioned window"


def test_header_filter_reaches_scan(spark, sf001):
    plan = physical(matrix_jobs.matrix_labels(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(line_no,0\)", plan)


def test_columns_pruned_at_scan(spark, sf001):
    plan = physical(spectrum_jobs.parse_file_times(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("content" not in s for s in schemas)


@pytest.mark.parametrize("job", [spectrum_jobs.natural_file_order, spectrum_jobs.time_file_order])
def test_file_order_reads_no_text(spark, sf001, tables_dir, job):
    spark.read.parquet(f"{sf001}/spectrum_files.parquet").drop("content").write.parquet(f"{tables_dir}/spectrum_files.parquet")
    assert sorted(job(spark, tables_dir).collect()) == sorted(job(spark, sf001).collect())
