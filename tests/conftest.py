"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("order_events", "order_events_v1", "order_events_peak", "event_messages", "facilities", "schema_registry")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("fulfilment-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps and dates as integer microseconds since the epoch (UTC), floats as float."""
    import datetime as dt

    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif s.dtype == object and isinstance(next(iter(s.dropna()), None), (dt.date, dt.datetime)):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None).astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns, same rows, floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normal(actual), _normal(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if x is None or y is None or (isinstance(x, float) and math.isnan(x)) or (
                    isinstance(y, float) and math.isnan(y)):
                xn = x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA
                yn = y is None or (isinstance(y, float) and math.isnan(y)) or y is pd.NA
                assert xn and yn, f"column {c} row {i}: {x!r} != {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"column {c} row {i}: {x} != {y}"
            else:
                assert x == y, f"column {c} row {i}: {x!r} != {y!r}"


def check_against_sql(df, sql: str, source_dir: str, rel: float = 1e-9) -> None:
    expected = duck(source_dir).execute(sql).fetchdf()
    actual = df.toPandas()
    expected.columns = [c for c in actual.columns] if len(expected.columns) == len(actual.columns) else expected.columns
    assert_frames_match(actual, expected, rel)
