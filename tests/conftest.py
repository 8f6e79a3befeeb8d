"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

import datetime
import os
import sys
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + (os.pathsep + os.environ["PYTHONPATH"] if os.environ.get("PYTHONPATH") else "")

TABLES = ["text_files", "line_stream", "stored_counts", "problems", "cell_lines", "operand_cells", "documents"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tallymat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def fresh_dir():
    """A new folder under /tmp for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(sql, data_dir=None, frames=None):
    """Run DuckDB SQL over the stored tables of ``data_dir`` and/or given pandas frames."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    if data_dir is not None:
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (frames or {}).items():
        con.register(name, frame)
    return con.execute(sql).fetchdf()


def _naive(df):
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif isinstance(df[c].dropna().head(1).squeeze(), datetime.date):
            df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(spark_df, expected, tol=1e-6):
    """Equal as multisets of rows, columns in the same order; floats within ``tol``."""
    got = _naive(spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df)
    exp = _naive(expected)
    assert list(got.columns) == list(exp.columns)
    assert len(got) == len(exp)
    floats = [c for c in got.columns if got[c].dtype.kind == "f" or exp[c].dtype.kind == "f"]
    keys = [c for c in got.columns if c not in floats]
    got = got.sort_values(keys + floats, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys + floats, kind="mergesort").reset_index(drop=True)
    for c in keys:
        a = got[c].astype(object).where(got[c].notna(), None).tolist()
        b = exp[c].astype(object).where(exp[c].notna(), None).tolist()
        assert a == b, c
    for c in floats:
        assert np.allclose(got[c].astype(float), exp[c].astype(float), rtol=tol, atol=tol, equal_nan=True), c
