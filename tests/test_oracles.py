"""Jobs against their DuckDB reference SQL on the shipped tables."""

import duckdb
import pytest

from conftest import rows_of
from spectraflow.oracles import ORACLES
from spectraflow.plans import matrix_jobs, run_jobs, spectrum_jobs

TABLES = ("runs", "sweep_settings", "spectrum_files", "matrices", "matrix_lines", "instrument_files")
JOBS = {**{n: getattr(run_jobs, n) for n in ("sweep_settings_validation", "current_sweep_settings",
                                             "run_catalog", "delivery_duplicates")},
        **{n: getattr(spectrum_jobs, n) for n in ("latest_spectrum_uploads", "detect_file_headers",
                                                  "parse_file_times", "band_area_traces")},
        **{n: getattr(matrix_jobs, n) for n in ORACLES if hasattr(matrix_jobs, n)}}


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    df = JOBS[name](spark, folder)
    want, cols = duck(folder, ORACLES[name])
    assert cols == df.columns
    assert rows_of(df.collect(), cols) == rows_of(want, cols)
