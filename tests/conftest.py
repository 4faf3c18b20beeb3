"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ["price_bars", "raw_articles", "price_feed", "news_responses", "news_corpus", "ticker_universe"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="bourse-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("bourse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with one view per table of `folder`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("SET enable_progress_bar = false")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


# Statements that are slow in DuckDB (brute-force checks) are materialized
# once per connection and reused by the statements that depend on them.
MATERIALIZED = frozenset({"match_corpus_articles"})


def materialize(con):
    from bourse.plans import checksql

    for name in sorted(MATERIALIZED):
        con.execute(f"CREATE TABLE {name} AS {checksql.statement(name)}")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return materialize(duck_views(root))


@pytest.fixture(scope="session")
def odd_duck():
    return materialize(duck_views(data_dir("odd")))


def _canon(v):
    """One comparable Python value per cell: NULL, NaN and NaT all become None."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        if hasattr(v, "hour"):
            return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
        return v.isoformat() + " 00:00:00.000000"
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return str([_canon(x) for x in v])
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, float):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return f"{v:.6e}"
    return str(v)


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({c: [_canon(v) for v in df[c].tolist()] for c in df.columns}, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Order-free comparison of two result sets; doubles within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalize(actual), _normalize(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    e = e.sort_values(keys, key=lambda s: s.map(_sort_key)).reset_index(drop=True)
    for c in keys:
        av, ev = a[c].tolist(), e[c].tolist()
        for i, (x, y) in enumerate(zip(av, ev)):
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y)
            elif isinstance(x, bool) or isinstance(y, bool):
                assert bool(x) == bool(y), (c, i, x, y)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=float_tol, abs_tol=float_tol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
