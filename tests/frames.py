"""Helpers to compare Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per Parquet table of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    from pyspark.sql import Row
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out if cols else []


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return abs((a - b).total_seconds()) <= max(tol, 1e-6) + 1e-9
    return a == b


def _sort_key(row):
    def k(v):
        if v is None:
            return (1, "", 0)
        if isinstance(v, bool):
            return (0, "bool", int(v))
        if isinstance(v, int):
            return (0, "num", v)
        if isinstance(v, float):
            return (0, "num", round(v, 3))
        if isinstance(v, tuple):
            return (0, "tuple", tuple(k(x) for x in v))
        return (0, type(v).__name__, v)
    return tuple(k(v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6, ordered: bool = False,
                     max_report: int = 5) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    bad = []
    for a, e in zip(actual, expected):
        if len(a) != len(e) or not all(_close(x, y, tol) for x, y in zip(a, e)):
            bad.append((a, e))
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:max_report]}"
