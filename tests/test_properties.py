"""Properties on generated inputs: exact formatting, binning and ordering, thinning
invariants, and results that do not depend on other runs."""

import re

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of
from spectraflow.functions.numeric import float_bin_key, format_fixed
from spectraflow.functions.text import natural_key
from spectraflow.operators.select import thin_linear
from spectraflow.plans import spectrum_jobs as SJ

FAST = settings(max_examples=6, deadline=None)
values = st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=300)


@FAST
@given(values, st.sampled_from([2, 3, 4, 6]))
def test_format_matches_python(spark, xs, decimals):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = [r.t for r in df.select(format_fixed(F.col("v"), decimals).alias("t")).collect()]
    assert got == [f"{x:.{decimals}f}" for x in xs]


@FAST
@given(st.lists(st.floats(min_value=0.0, max_value=5000.0, allow_nan=False), min_size=1, max_size=300))
def test_bins_match_floor_division(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = [r.k for r in df.select(float_bin_key(F.col("v")).alias("k")).collect()]
    assert got == [int(x // 0.1) for x in xs]


def python_natural(name):
    parts = re.findall(r"[0-9]+|[^0-9]+", name)
    return [(0, int(p), "") if p[0].isdigit() else (1, 0, p) for p in parts], name


names = st.lists(st.text(alphabet="ab_Z09. ", min_size=1, max_size=8), min_size=2, max_size=40, unique=True)


@FAST
@given(names)
def test_natural_order_matches_python(spark, ns):
    df = spark.createDataFrame([(n,) for n in ns], "n string")
    got = [r.n for r in df.orderBy(natural_key(F.col("n")), F.col("n")).collect()]
    assert got == sorted(ns, key=python_natural)


@FAST
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=0, max_value=70))
def test_thinning_keeps_both_ends_in_order(spark, n, skip):
    df = spark.createDataFrame([(1, i, n) for i in range(n)], "run_id long, spectrum_idx long, n_spectra long")
    kept = sorted(r.spectrum_idx for r in thin_linear(df, F.lit(skip)).collect())
    assert kept[0] == 0 and kept[-1] == n - 1 and len(kept) == len(set(kept))
    assert kept == sorted({i for i in range(n) if i % (skip + 1) == 0} | {n - 1})


def test_combine_does_not_depend_on_other_runs(spark, sf001, tables_dir):
    files = pd.read_parquet(f"{sf001}/spectrum_files.parquet")
    one = int(files.run_id.value_counts().index[0])
    alone = spark.createDataFrame(files[files.run_id == one])
    alone.write.parquet(f"{tables_dir}/spectrum_files.parquet")
    cols = ["run_id", "spectrum_idx", "source_file", "row_key", "wavenumber", "intensity"]
    got = SJ.combine_spectrum_folders(spark, tables_dir).collect()
    want = SJ.combine_spectrum_folders(spark, sf001).filter(F.col("run_id") == one).collect()
    assert rows_of(got, cols) == rows_of(want, cols)
