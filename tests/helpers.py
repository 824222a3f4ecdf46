"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from resalekit.sources.tables import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``tables_dir`` as a view, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert the Spark frame has the same rows and column names as ``expected``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(g, e)):
        assert _close(x, y, rel, abs_), f"row {i}: {x} != {y}"


def assert_matches_sql(spark_df, tables_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-9):
    expected = duck(tables_dir).execute(sql).df()
    assert_same_rows(spark_df, expected, ordered=ordered, rel=rel, abs_=abs_)
