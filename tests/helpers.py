"""Helpers for comparing Spark results with DuckDB and with hand-written answers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
import pandas as pd

TABLES = ("price_bars", "bar_updates", "bar_lines", "listings", "trading_days", "range_requests")


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of a tables folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duckdb_over(folder).execute(sql).df()


def _norm(v):
    """Canonical text for non-float values: dates and midnight timestamps as YYYY-MM-DD."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Values in a form both engines' results share (dates as text, nulls as None)."""
    out = df.copy().astype(object)
    for c in out.columns:
        out[c] = [_norm(v) if not isinstance(v, float) else v for v in out[c].tolist()]
    return out


def rows_equal(a: pd.DataFrame, b: pd.DataFrame, keys: Iterable[str], rel: float = 1e-9) -> list[str]:
    """Differences between two frames matched on ``keys`` (empty when equal)."""
    keys = list(keys)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
        return problems
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), b[col].tolist())):
            if isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y):
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or (isinstance(x, float) and math.isnan(x)) or (
                    isinstance(y, float) and math.isnan(y)
                ):
                    if not (_norm(x) is None and _norm(y) is None):
                        problems.append(f"{col}[{i}]: {x!r} != {y!r}")
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel):
                    problems.append(f"{col}[{i}]: {x!r} != {y!r}")
            elif _norm(x) != _norm(y):
                problems.append(f"{col}[{i}]: {x!r} != {y!r}")
            if len(problems) > 10:
                return problems
    return problems


def bars_frame(spark, rows, extra_schema: str | None = None):
    """Bars from tuples (Date text or None, ticker, close, volume)."""
    schema = extra_schema or "Date string, ticker string, close double, volume bigint"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("Date", df["Date"].cast("date"))
