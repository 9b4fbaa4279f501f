"""Sweep labels, time labels, thinning and cropping on hand-derived cases."""

import pytest

from spectraflow.operators import select as S
from spectraflow.operators import settings as ST
from spectraflow.plans import matrix_jobs as MJ
from spectraflow.plans import run_jobs as RJ
from spectraflow.sources import matrices as M
from spectraflow.sources.tables import load
from tables import matrix, run_row, ts, write_tables


def blank_matrix(matrix_id, run_id, labels):
    return matrix(matrix_id, run_id, "Wavenumber," + ",".join(labels) + "\n1000.0," + ",".join("1" for _ in labels))


def cv_setting(setting_id, run_id, e_vertex2, t_eq, minutes=0, sweep="CV ", scan_rate=0.5, n_scans=1):
    return (setting_id, run_id, ts(minutes), sweep, t_eq, 0.0, 1.0, e_vertex2, None, scan_rate, n_scans)


def lv_setting(setting_id, run_id, e_begin, e_end, t_eq, minutes=0):
    return (setting_id, run_id, ts(minutes), "lv", t_eq, e_begin, None, None, e_end, 0.25, None)


@pytest.fixture()
def sweep_tables(spark, tables_dir):
    lines = (blank_matrix(1, 1, ["x"] * 8) + blank_matrix(2, 2, ["x"] * 10) + blank_matrix(3, 3, ["x"] * 7)
             + blank_matrix(4, 4, ["x"] * 6) + blank_matrix(5, 5, ["x"] * 4))
    settings = [
        cv_setting(1, 1, 0.0, 0.0),
        cv_setting(2, 2, -1.0, 2.0),
        cv_setting(3, 3, -0.5, 0.0),
        cv_setting(9, 3, -0.5, 0.0, minutes=5, scan_rate=0.0),   # later but invalid: ignored
        cv_setting(8, 3, 5.0, 0.0, minutes=-5),                  # earlier and invalid
        lv_setting(4, 4, 0.0, 1.0, 2.0),
        lv_setting(5, 5, 1.0, 0.0, 0.0),
        lv_setting(6, 5, 1.0, 1.0, 0.0, minutes=9),              # equal ends: invalid
    ]
    settings.append(settings[0])                                 # a repeated delivery
    return write_tables(spark, tables_dir, matrix_lines=lines, sweep_settings=settings)


def labels_of(df, matrix_id):
    return [r.label for r in df.filter(f"matrix_id = {matrix_id}").orderBy("spectrum_idx").collect()]


def volts(*values):
    return [f"{v:.4f} V" for v in values]


def test_cv_labels(spark, sweep_tables):
    cv = MJ.relabel_cv_matrices(spark, sweep_tables)
    assert labels_of(cv, 1) == volts(0, 0.25, 0.5, 0.75, 1, 0.75, 0.5, 0.25)
    assert labels_of(cv, 2) == volts(0, 0, 0, 0.5, 1, 0.5, 0, -0.5, -1, -0.5)
    assert labels_of(cv, 3) == volts(0, 0.5, 1, 0.5, 0, -0.5, -0.25)
    const = MJ.relabel_cv_matrices_constant_rate(spark, sweep_tables)
    assert labels_of(const, 3) == ["0.0000 V", "0.4286 V", "0.8571 V", "0.7143 V", "0.2857 V", "-0.1429 V", "-0.4286 V"]


def test_lv_labels_and_steps(spark, sweep_tables):
    lv = MJ.relabel_lv_matrices(spark, sweep_tables)
    assert labels_of(lv, 4) == volts(0, 0, 0, 0.25, 0.5, 0.75)
    assert labels_of(lv, 5) == volts(1, 0.75, 0.5, 0.25)
    cv_rows = {r.matrix_id: r for r in MJ.cv_step_summary(spark, sweep_tables).collect()}
    assert {m: round(r.step_v, 6) for m, r in cv_rows.items() if r.step_v is not None} == {1: 0.25, 2: 0.5}
    assert not cv_rows[3].is_valid  # the latest cyclic entry of run 3 has a zero rate
    lv_rows = {r.matrix_id: r for r in MJ.lv_step_summary(spark, sweep_tables).collect()}
    assert round(lv_rows[4].step_v, 6) == 0.25
    assert not lv_rows[5].is_valid and lv_rows[5].step_v is None  # the latest entry is invalid


def test_current_settings_and_validation(spark, sweep_tables):
    cur = {(r.run_id, r.sweep): r.setting_id for r in RJ.current_sweep_settings(spark, sweep_tables).collect()}
    assert cur == {(1, "cv"): 1, (2, "cv"): 2, (3, "cv"): 3, (4, "lv"): 4, (5, "lv"): 5}
    valid = {r.setting_id: r.is_valid for r in RJ.sweep_settings_validation(spark, sweep_tables).collect()}
    assert valid == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False, 8: False, 9: False}


@pytest.fixture()
def time_label_tables(spark, tables_dir):
    lines = (blank_matrix(1, 1, ["x"] * 4) + blank_matrix(2, 2, ["x"] * 8)
             + blank_matrix(3, 3, ["0.125s", "0.500s", "Spectrum 12", "dark", "0.2500 V"]))
    runs = [run_row(1, total_s=1.0), run_row(2, total_s=1.0), run_row(3, ref_s=0.5, total_s=0.0)]
    return write_tables(spark, tables_dir, matrix_lines=lines, runs=runs)


def test_time_labels(spark, time_label_tables):
    mid = MJ.relabel_time_matrices(spark, time_label_tables)
    assert labels_of(mid, 1) == ["0.125s", "0.375s", "0.625s", "0.875s"]
    assert mid.filter("matrix_id = 3").count() == 0
    start = MJ.relabel_time_matrices_start(spark, time_label_tables)
    assert labels_of(start, 2) == ["0.00s", "0.12s", "0.25s", "0.38s", "0.50s", "0.62s", "0.75s", "0.88s"]
    shifted = MJ.shift_time_matrices(spark, time_label_tables)
    assert labels_of(shifted, 3) == ["-0.375s", "0.000s", "11.500s", "dark", "0.2500 V"]


@pytest.fixture()
def select_tables(spark, tables_dir):
    two_leg = [0, 0.25, 0.5, 0.75, 1, 0.75, 0.5, 0.25]
    lines = (blank_matrix(1, 1, volts(*(two_leg * 2))) + blank_matrix(2, 2, [str(i) for i in range(11)])
             + blank_matrix(3, 3, ["0.125s", "0.375s", "0.625s", "0.875s"])
             + blank_matrix(4, 4, ["0.125s", "0.375s", "0.625s", "0.875s"])
             + blank_matrix(5, 5, ["1", "0.75", "0.5", "0.25"]) + blank_matrix(6, 6, ["only"]))
    runs = [run_row(1), run_row(2, skip_every=2), run_row(3, crop_start=0.25, crop_stop=0.7),
            run_row(4, crop_start=9.0, crop_stop=0.7), run_row(5, crop_start=0.25, crop_stop=0.5),
            run_row(6, skip_every=0)]
    settings = [cv_setting(1, 1, 0.0, 0.0)]
    return write_tables(spark, tables_dir, matrix_lines=lines, runs=runs, sweep_settings=settings)


def test_linear_thinning(spark, select_tables):
    thin = MJ.thin_matrices_linear(spark, select_tables)
    assert [r.spectrum_idx for r in thin.filter("matrix_id = 2").orderBy("spectrum_idx").collect()] == [0, 3, 6, 9, 10]
    assert [r.spectrum_idx for r in thin.filter("matrix_id = 6").collect()] == [0]


def test_cv_thinning_and_suggestions(spark, select_tables):
    lines = load(spark, select_tables, "matrix_lines")
    stats = S.value_stats(M.headers(lines).filter("matrix_id = 1"))
    cv = ST.latest(load(spark, select_tables, "sweep_settings"), "cv")
    kept = sorted(r.spectrum_idx for r in S.thin_cv(stats, cv, step=0.5, tol_pos=0.01, tol_neg=0.01).collect())
    assert kept == [0, 2, 4, 8, 12, 14, 15]
    step = {r.matrix_id: r.step for r in MJ.suggest_voltage_step(spark, select_tables).collect()}
    assert step[1] == 0.0667
    ext = {r.matrix_id: (r.n_values, r.v_min, r.v_max) for r in MJ.matrix_axis_extent(spark, select_tables).collect()}
    assert ext[1] == (16, 0.0, 1.0)
    grid = MJ.match_voltage_grid(spark, select_tables).filter("matrix_id = 1").orderBy("k").collect()
    assert grid[0].first_idx == 0 and grid[-1].target == pytest.approx(1.0, abs=0.07)


def test_crop(spark, select_tables):
    by_value = MJ.crop_matrices(spark, select_tables)
    assert [r.spectrum_idx for r in by_value.filter("matrix_id = 3").orderBy("spectrum_idx").collect()] == [0, 1, 2]
    assert [r.spectrum_idx for r in by_value.filter("matrix_id = 4").orderBy("spectrum_idx").collect()] == [2, 3]
    assert [r.spectrum_idx for r in by_value.filter("matrix_id = 5").orderBy("spectrum_idx").collect()] == [2, 3]
    by_pos = MJ.crop_matrices_by_position(spark, select_tables)
    assert [r.spectrum_idx for r in by_pos.filter("matrix_id = 5").orderBy("spectrum_idx").collect()] == [0, 1]
    snap = {r.matrix_id: (r.lo_rank, r.hi_rank, r.lo, r.hi) for r in MJ.snap_crop_bounds(spark, select_tables).collect()}
    assert snap[3] == (0, 2, 0.125, 0.625) and snap[4] == (2, 3, 0.625, 0.875)
