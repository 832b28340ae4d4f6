"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = (
    "line_items",
    "account_pages",
    "cost_pages",
    "usage_pages",
    "cost_history",
    "history_slices",
    "run_log",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared test tables (from TEST_DATA_DIR, no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("t", value.astimezone(dt.timezone.utc))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if hasattr(value, "asDict"):
        return ("r", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("r", tuple(_norm(v) for v in value.values()))
    return ("v", value)


def _sort_key(row):
    return tuple((k, repr(v) if k != "f" else f"{round(v, 6):.6f}") for k, v in row)


def _close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    ka, va = a
    kb, vb = b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if ka in ("l", "r") and kb in ("l", "r"):
        return len(va) == len(vb) and all(_close(x, y, rel, abs_tol) for x, y in zip(va, vb))
    if ka == "n" or kb == "n":
        return Decimal(str(va)) == Decimal(str(vb))
    return va == vb


def assert_same_rows(spark_columns, spark_rows, duck_columns, duck_rows_, label: str = "") -> None:
    """Both results hold the same rows (any order); doubles within a relative 1e-9."""
    assert list(spark_columns) == list(duck_columns), f"{label}: columns {spark_columns} != {duck_columns}"
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_sort_key)
    assert len(left) == len(right), f"{label}: {len(left)} rows != {len(right)} rows"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert ok, f"{label}: row {i} differs:\n spark {a}\n duck  {b}"
