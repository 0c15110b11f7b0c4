"""Shared fixtures: a local Spark session, the capture tables and a SQL comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["conn_test", "conn_train", "capture_lines", "detector_scores", "sensors"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="flowsentry-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("flowsentry-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v + 0.0, 6) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None):
    """Spark result and SQL result hold the same rows (as multisets, doubles to 6 places)."""
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*[f"`{c}`" for c in columns]).collect()]
    con = duck_for(folder)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    for g, w in zip(got_sorted, want_sorted):
        assert g == w, f"{g} != {w}"
