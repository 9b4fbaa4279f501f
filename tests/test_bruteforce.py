"""Jobs without reference SQL against plain-Python versions, on the shipped tables.

Each brute-force version follows the job's documented rules directly, one
file or matrix at a time, with Python's own float formatting, ``//``,
``csv`` and ``numpy.arange``.
"""

import csv
import math
import re
import struct
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from conftest import rows_of
from spectraflow.plans import instrument_jobs as IJ
from spectraflow.plans import matrix_jobs as MJ
from spectraflow.plans import spectrum_jobs as SJ

KEYWORDS = ("wavenumbers", "cm^-1", "absorbance", "a.u.")
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
SCALES = ["sf0.01", "odd"]


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


# ---------------------------------------------------------------- spectrum files

def current_files(files, csv_only=True):
    f = files.drop_duplicates("file_id")
    if csv_only:
        f = f[f.file_name.str.lower().str.endswith(".csv")]
    f = f.sort_values(["uploaded_at", "file_id"])
    return f.groupby(["run_id", "file_name"], as_index=False).tail(1)


def parse(content):
    """(has_header, points [(line_no, wn, inten)], bad [(line_no, text)], n_data, first_data)."""
    if content is None:
        return None
    lines = [(i, ln.strip("\r ")) for i, ln in enumerate(content.split("\n"))]
    nonblank = [x for x in lines if x[1] != ""]
    header = bool(nonblank) and any(k in nonblank[0][1].lower() for k in KEYWORDS)
    body = nonblank[1:] if header else nonblank
    points, bad = [], []

    def value(t):
        t = t.strip()
        return None if t.lower() == "nan" else float(t)

    for i, text in body:
        f = text.split(",")
        ok = len(f) == 2 and all(DECIMAL.match(x.strip()) or x.strip().lower() == "nan" for x in f)
        if ok:
            points.append((i, value(f[0]), value(f[1])))
        else:
            bad.append((i, text))
    return header, points, bad, len(body), (body[0][1] if body else None)


def natural_key(name):
    parts = re.findall(r"[0-9]+|[^0-9]+", name)
    return [(0, int(p), "") if p[0] in "0123456789" else (1, 0, p) for p in parts], name


def bins_of(points, mode, on_duplicate):
    groups = {}
    for line_no, wn, inten in points:
        if wn is None:
            continue
        if mode == "float":
            key = int(wn // 0.1)
        else:
            d = Decimal(repr(wn)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            key = int(math.floor(d * 10))
        groups.setdefault(key, []).append((line_no, inten))
    out, conflict = {}, False
    for key, vals in groups.items():
        vals.sort()
        conflict |= len(vals) > 1
        if on_duplicate == "mean":
            present = [v for _, v in vals if v is not None]
            out[key] = sum(present) / len(present) if present else None
        else:
            out[key] = vals[0][1]
    return out, conflict


def brute_combine(folder, mode="float", on_duplicate="error"):
    cur = current_files(table(folder, "spectrum_files"))
    rows = []
    for run_id, g in cur.groupby("run_id"):
        files = []
        for r in g.itertuples():
            p = parse(none_if_nan(r.content))
            if p is None or not p[1]:
                continue
            b, conflict = bins_of(p[1], mode, on_duplicate)
            if not b:
                continue
            files.append((r.file_name, b, conflict))
        if not files or (on_duplicate == "error" and any(c for _, _, c in files)):
            continue
        files.sort(key=lambda x: natural_key(x[0]))
        grid = sorted({k for _, b, _ in files for k in b})
        for idx, (name, b, _) in enumerate(files):
            for k in grid:
                rows.append(dict(run_id=run_id, spectrum_idx=idx, source_file=name, row_key=k,
                                 wavenumber=k / 10, intensity=b.get(k)))
    return rows


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mode,on_duplicate,job", [
    ("float", "error", SJ.combine_spectrum_folders),
    ("float", "first", SJ.combine_spectrum_folders_first),
    ("float", "mean", SJ.combine_spectrum_folders_mean),
    ("decimal", "error", SJ.combine_spectrum_folders_decimal),
])
def test_combine(spark, data_root, scale, mode, on_duplicate, job):
    folder = f"{data_root}/{scale}"
    df = job(spark, folder)
    assert rows_of(df.collect(), df.columns) == rows_of(brute_combine(folder, mode, on_duplicate), df.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_points_and_rejects(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    cur = current_files(table(folder, "spectrum_files"))
    pts, rej = [], []
    for r in cur.itertuples():
        p = parse(none_if_nan(r.content))
        base = dict(run_id=r.run_id, file_id=r.file_id, file_name=r.file_name)
        if p is None:
            rej.append(dict(base, line_no=None, reason="unreadable", line=None))
            continue
        if not p[1]:
            rej.append(dict(base, line_no=None, reason="no points", line=None))
        pts += [dict(base, row_key=i, wavenumber=w, intensity=v) for i, w, v in p[1]]
        rej += [dict(base, line_no=i, reason="not a point", line=t) for i, t in p[2]]
    got = SJ.spectrum_file_points(spark, folder)
    assert rows_of(got.collect(), got.columns) == rows_of(pts, got.columns)
    got = SJ.spectrum_file_rejects(spark, folder)
    assert rows_of(got.collect(), got.columns) == rows_of(rej, got.columns)


def file_time(name):
    stem = re.sub(r"\.[^.]*$", "", name)
    m = re.search(r"t\s*=\s*([\d.]+)", stem)
    if not m:
        return None
    try:
        return float(m.group(1))
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_time_resolved(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    cur = current_files(table(folder, "spectrum_files"))
    rejects, kept = [], {}
    for r in cur.itertuples():
        t = file_time(r.file_name)
        p = parse(none_if_nan(r.content))
        if "static" in r.file_name.lower():
            reason = "static"
        elif t is None:
            reason = "no time"
        elif p is None or p[3] == 0:
            reason = "unreadable"
        elif len(p[4].split(",")) < 2:
            reason = "too few columns"
        elif len(p[4].split(",")) > 2:
            reason = "too many columns"
        else:
            reason = None
        if reason:
            rejects.append(dict(run_id=r.run_id, file_id=r.file_id, file_name=r.file_name, reason=reason))
        else:
            kept.setdefault(r.run_id, []).append((r.file_name, t, p))
    got = SJ.time_file_rejects(spark, folder)
    assert rows_of(got.collect(), got.columns) == rows_of(rejects, got.columns)
    rows = []
    for run_id, files in kept.items():
        binned = [(name, t, *bins_of(p[1], "float", "error")) for name, t, p in files]
        if any(c for *_, c in binned):
            continue
        binned.sort(key=lambda x: (float(f"{x[1]:.2f}"), x[1], x[0]))
        grid = sorted({k for _, _, b, _ in binned for k in b})
        for idx, (name, t, b, _) in enumerate(binned):
            for k in grid:
                rows.append(dict(run_id=run_id, spectrum_idx=idx, label=f"{t:.2f}", file_time=t, source_file=name,
                                 row_key=k, wavenumber=k / 10, intensity=b.get(k)))
    got = SJ.combine_time_resolved_folders(spark, folder)
    assert rows_of(got.collect(), got.columns) == rows_of(rows, got.columns)


# ---------------------------------------------------------------- matrices

def matrices(folder):
    lines = table(folder, "matrix_lines").sort_values(["matrix_id", "line_no"])
    out = {}
    for mid, g in lines.groupby("matrix_id"):
        rec = {r.line_no: r.line for r in g.itertuples()}
        head = next(csv.reader([rec[0].rstrip("\r")])) if 0 in rec else []
        data = []
        for ln in sorted(k for k in rec if k >= 1):
            f = rec[ln].rstrip("\r").split(",")
            if not DECIMAL.match(f[0].strip()):
                continue
            cells = []
            for i in range(len(head) - 1):
                c = f[i + 1].strip() if i + 1 < len(f) else ""
                try:
                    v = float(c)
                    v = None if math.isnan(v) else v
                except ValueError:
                    v = None
                cells.append(v)
            data.append((ln, float(f[0]), cells))
        out[mid] = dict(run_id=g.run_id.iloc[0], labels=head[1:], data=data)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_matrix_points_and_background(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    mats = matrices(folder)
    runs = table(folder, "runs").set_index("run_id")
    pts, sub, zero = [], [], []
    for mid, m in mats.items():
        b = runs.background_idx.get(m["run_id"]) if m["run_id"] in runs.index else None
        b = 0 if b is None or pd.isna(b) else int(b)
        for ln, wn, cells in m["data"]:
            for i, (lab, c) in enumerate(zip(m["labels"], cells)):
                pts.append(dict(matrix_id=mid, run_id=m["run_id"], spectrum_idx=i, line_no=ln, label=lab,
                                wavenumber=wn, intensity=c))
                if m["run_id"] in runs.index and b < len(m["labels"]):
                    bg = cells[b]
                    d = None if c is None or bg is None else c - bg
                    sub.append(dict(matrix_id=mid, spectrum_idx=i, line_no=ln, wavenumber=wn, intensity=d))
                    zero.append(dict(matrix_id=mid, spectrum_idx=i, line_no=ln, wavenumber=wn,
                                     intensity=0.0 if i == b else d))
    for job, want in ((MJ.matrix_points, pts), (MJ.subtract_background_matrices, sub),
                      (MJ.subtract_background_zero_fill, zero)):
        got = job(spark, folder)
        assert rows_of(got.collect(), got.columns) == rows_of(want, got.columns)


def potential(label):
    m = re.search(r"[-+]?\d*\.\d+|\d+", label)
    return float(m.group()) if m else None


def first_number(label):
    m = re.search(r"([-+]?\d*\.?\d+)", label)
    return float(m.group(1)) if m else None


def latest_cv(folder):
    s = table(folder, "sweep_settings").drop_duplicates("setting_id")
    s = s[s.sweep.str.strip().str.lower() == "cv"]
    out = {}
    for r in s.sort_values(["entered_at", "setting_id"]).itertuples():
        vals = [r.t_eq, r.e_begin, r.e_vertex1, r.e_vertex2, r.scan_rate, r.n_scans]
        if any(v is None or pd.isna(v) for v in vals):
            continue
        lo, hi = min(r.e_vertex1, r.e_vertex2), max(r.e_vertex1, r.e_vertex2)
        if r.scan_rate > 0 and r.t_eq >= 0 and r.n_scans >= 1 and lo <= r.e_begin <= hi and not (
                r.e_begin == r.e_vertex1 == r.e_vertex2):
            out[r.run_id] = r
    return out


def cv_volt(i, n, s, mirror=True):
    eb, e1, e2, r, h = s.e_begin, s.e_vertex1, s.e_vertex2, s.scan_rate, s.t_eq
    d1, d2 = abs(e1 - eb) / r, abs(e2 - e1) / r
    d3 = (0.0 if eb == e2 else d1) if mirror else abs(eb - e2) / r
    c = d1 + d2 + d3
    t = i * ((h + s.n_scans * c) / n)
    if t < h:
        return eb
    u = (t - h) % c
    if u < d1:
        return eb + (e1 - eb) * (u / d1)
    if u < d1 + d2:
        return e1 + (e2 - e1) * ((u - d1) / d2)
    return e2 + (eb - e2) * ((u - d1 - d2) / d3)


@pytest.mark.parametrize("scale", SCALES)
def test_cv_labels_and_selection(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    mats, cv = matrices(folder), latest_cv(folder)
    labels, const, verts, grid_rows, thin = [], [], [], [], []
    for mid, m in mats.items():
        n = len(m["labels"])
        s = cv.get(m["run_id"])
        if s is not None:
            for i in range(n):
                for mirror, out in ((True, labels), (False, const)):
                    text = f"{cv_volt(i, n, s, mirror):.4f}"
                    v = float(text)
                    out.append(dict(matrix_id=mid, spectrum_idx=i, label=text + " V", axis_value=0.0 if v == 0 else v))
        v = [potential(lab) for lab in m["labels"]]
        present = [x for x in v if x is not None]
        if len(present) < 2:
            continue
        step = round((max(present) - min(present)) / (len(present) - 1), 4)
        if step == 0:
            continue
        vmin, vmax = min(present), max(present)
        matches = {}
        for k, g in enumerate(np.arange(vmin, vmax + step / 2, step)):
            hits = [i for i, x in enumerate(v) if x is not None and g - step <= x <= g + step]
            if hits:
                grid_rows.append(dict(matrix_id=mid, k=k, target=float(g), first_idx=hits[0], last_idx=hits[-1]))
                matches[("g", k)] = (hits[0], hits[-1])
        if s is None:
            continue
        for name in ("e_begin", "e_vertex1", "e_vertex2"):
            t = getattr(s, name)
            hits = [i for i, x in enumerate(v) if x is not None and t - step <= x <= t + step]
            if hits:
                verts.append(dict(matrix_id=mid, target_name=name, target=t, first_idx=hits[0], last_idx=hits[-1]))
                matches[name] = (hits[0], hits[-1])
        if len(present) == n:
            keep = {0, n - 1} | {i for pair in matches.values() for i in pair}
            thin += [dict(matrix_id=mid, spectrum_idx=i, label=m["labels"][i]) for i in sorted(keep)]
    for job, want in ((MJ.relabel_cv_matrices, labels), (MJ.relabel_cv_matrices_constant_rate, const),
                      (MJ.match_vertices, verts), (MJ.match_voltage_grid, grid_rows), (MJ.thin_matrices_cv, thin)):
        got = job(spark, folder)
        assert rows_of(got.collect(), got.columns) == rows_of(want, got.columns), job.__name__


@pytest.mark.parametrize("scale", SCALES)
def test_thinning_to_a_chosen_step(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    step, above, below, cv, want = 0.05, 0.01, 0.005, latest_cv(folder), []
    for mid, m in matrices(folder).items():
        v, s = [potential(lab) for lab in m["labels"]], cv.get(m["run_id"])
        if s is None or None in v or not v:
            continue
        targets = [s.e_begin, s.e_vertex1, s.e_vertex2, *np.arange(min(v), max(v) + step / 2, step)]
        hits = [[i for i, x in enumerate(v) if t - below <= x <= t + above] for t in targets]
        keep = {0, len(v) - 1} | {i for h in hits if h for i in (h[0], h[-1])}
        want += [dict(matrix_id=mid, spectrum_idx=i, label=m["labels"][i]) for i in keep]
    got = MJ.thin_matrices_cv(spark, folder, step, above, below)
    assert want and rows_of(got.collect(), got.columns) == rows_of(want, got.columns)


@pytest.mark.parametrize("scale", SCALES)
def test_crop_and_sort(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    mats = matrices(folder)
    runs = table(folder, "runs").set_index("run_id")
    by_value, by_pos, snaps, order = [], [], [], []
    for mid, m in mats.items():
        labs = m["labels"]
        keyed = sorted(range(len(labs)), key=lambda i: (natural_key(labs[i])[0], i))
        order += [dict(matrix_id=mid, spectrum_idx=j, label=labs[i], source_idx=i) for j, i in enumerate(keyed)]
        vals = [first_number(x) for x in labs]
        sv = sorted(x for x in vals if x is not None)
        if not sv:
            continue
        r = runs.loc[m["run_id"]] if m["run_id"] in runs.index else None
        start = sv[0] if r is None or pd.isna(r.crop_start) else r.crop_start
        stop = sv[-1] if r is None or pd.isna(r.crop_stop) else r.crop_stop
        i0 = min(range(len(sv)), key=lambda i: abs(sv[i] - start))
        i1 = min(range(len(sv)), key=lambda i: abs(sv[i] - stop))
        i0, i1 = min(i0, i1), max(i0, i1)
        lo, hi = sv[i0], sv[i1]
        snaps.append(dict(matrix_id=mid, lo_rank=i0, hi_rank=i1, lo=lo, hi=hi))
        by_value += [dict(matrix_id=mid, spectrum_idx=i, label=labs[i], axis_value=x, lo=lo, hi=hi)
                     for i, x in enumerate(vals) if x is not None and lo <= x <= hi]
        by_pos += [dict(matrix_id=mid, spectrum_idx=i, label=labs[i]) for i in range(len(labs)) if i0 <= i <= i1]
    for job, want in ((MJ.snap_crop_bounds, snaps), (MJ.crop_matrices, by_value),
                      (MJ.crop_matrices_by_position, by_pos), (MJ.sort_matrix_columns, order)):
        got = job(spark, folder)
        assert rows_of(got.collect(), got.columns) == rows_of(want, got.columns), job.__name__


# ---------------------------------------------------------------- instrument files

@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_instrument_decode(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    files = table(folder, "instrument_files")
    spa, srs, bad = [], [], set()
    for r in files.itertuples():
        ext = r.path.lower().rsplit(".", 1)[-1]
        if ext not in ("spa", "srs"):
            continue
        b = bytes(r.content)
        ok = len(b) >= 8
        if ok:
            n, p = struct.unpack_from("<ii", b)
            ok = n >= 1 and p >= 1 and len(b) == 8 + 8 * p * (n + 1)
        if not ok:
            bad.add(r.file_id)
            continue
        axis = struct.unpack_from(f"<{p}d", b, 8)
        for s in range(1 if ext == "spa" else n):
            vals = struct.unpack_from(f"<{p}d", b, 8 + 8 * p * (s + 1))
            for j in range(p):
                v = None if math.isnan(vals[j]) else vals[j]
                if ext == "spa":
                    spa.append(dict(file_id=r.file_id, run_id=r.run_id, row_key=j, wavenumber=axis[j], intensity=v))
                else:
                    srs.append(dict(file_id=r.file_id, run_id=r.run_id, spectrum_idx=s, label=f"Spectrum {s + 1}",
                                    row_key=j, wavenumber=axis[j], intensity=v))
    got = IJ.convert_instrument_spectra(spark, folder)
    assert rows_of(got.collect(), got.columns) == rows_of(spa, got.columns)
    got = IJ.convert_series_files(spark, folder)
    assert rows_of(got.collect(), got.columns) == rows_of(srs, got.columns)
    assert {r.file_id for r in IJ.instrument_file_rejects(spark, folder).collect()} == bad


@pytest.mark.parametrize("scale", SCALES)
def test_matrix_shape(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = table(folder, "matrix_lines")
    want = {}
    for mid, g in lines.groupby("matrix_id"):
        rec = dict(zip(g.line_no, g.line))
        labels = next(csv.reader([rec[0].rstrip("\r")]))[1:]
        data = [rec[k].rstrip("\r") for k in sorted(rec) if k >= 1 and rec[k].rstrip("\r") != ""]
        want[mid] = (len(labels), len(data), sum(1 for ln in data if len(ln.split(",")) != len(labels) + 1),
                     sum(1 for ln in data for c in ln.split(",")[1:] if c == "" or c.lower() == "nan"),
                     sum(1 for i, lab in enumerate(labels) if lab in labels[:i]),
                     any(v.endswith("\r") for v in rec.values()))
    got = {r.matrix_id: (r.n_labels, r.n_data_lines, r.ragged_lines, r.empty_cells, r.repeated_labels, r.has_crlf)
           for r in MJ.matrix_shape_check(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_time_and_natural_file_order(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    cur = current_files(table(folder, "spectrum_files"))
    timed, natural = [], []
    for run_id, g in cur.groupby("run_id"):
        files = [(r.file_id, r.file_name, file_time(r.file_name)) for r in g.itertuples()]
        keep = [f for f in files if "static" not in f[1].lower() and f[2] is not None]
        keep.sort(key=lambda f: (float(f"{f[2]:.2f}"), f[2], f[1]))
        timed += [dict(run_id=run_id, file_id=f[0], file_name=f[1], file_time=f[2], label=f"{f[2]:.2f}",
                       spectrum_idx=i) for i, f in enumerate(keep)]
        files.sort(key=lambda f: natural_key(f[1]))
        natural += [dict(run_id=run_id, file_id=f[0], file_name=f[1], spectrum_idx=i) for i, f in enumerate(files)]
    for job, want in ((SJ.time_file_order, timed), (SJ.natural_file_order, natural)):
        got = job(spark, folder)
        assert rows_of(got.collect(), got.columns) == rows_of(want, got.columns), job.__name__
