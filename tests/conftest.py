import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from spectraflow.session import build_session, ensure_checkpoint_dir

    session = build_session(master="local[*]", shuffle_partitions=8, extra={"spark.driver.memory": "8g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def tables_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def rows_of(df_rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df_rows), key=repr)


def assert_same_rows(spark_df, expected_rows, columns=None):
    columns = columns or spark_df.columns
    got = rows_of(spark_df.collect(), columns)
    want = rows_of(expected_rows, columns)
    assert got == want
