"""Shared fixtures: one local Spark session, the test-data folders, and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return sf_dir("sf0.01")


def duck(sql: str, base_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    import datetime
    if v is None:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    import numpy as np
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(pdf, cols, digits):
    import pandas as pd
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x))
                         else _norm(x, digits) for x in rec))
    return out


def assert_same_rows(spark_df, sql: str, base_dir: str, digits: int = 6, cols=None):
    """Compare a Spark result with DuckDB SQL as multisets of rounded rows."""
    got = spark_df.toPandas()
    want = duck(sql, base_dir)
    cols = cols or list(got.columns)
    assert list(want.columns)[:len(cols)] == cols or set(cols) <= set(want.columns), (list(got.columns), list(want.columns))
    g = sorted(rows_of(got, cols, digits), key=repr)
    w = sorted(rows_of(want, cols, digits), key=repr)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    mismatches = [(a, b) for a, b in zip(g, w) if a != b]
    assert not mismatches, mismatches[:5]
