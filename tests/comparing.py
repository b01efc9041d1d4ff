"""Compares rows of Spark with rows of DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("bank_transactions", "replica_transactions", "accounts", "txn_corrections",
          "sync_runs", "dataset_files", "file_checksums", "orders", "lineitem", "events", "customer", "part",
          "supplier", "nation", "region")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else str(v.normalize())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _coarse(row: tuple) -> tuple:
    return tuple(f"{v:.4g}" if isinstance(v, float) else repr(v) for v in row)


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal multisets of rows; floating-point values may differ in the last digits."""
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    rest_g = sorted((cg - cw).elements(), key=_coarse)
    rest_w = sorted((cw - cg).elements(), key=_coarse)
    if len(rest_g) == len(rest_w) and all(_close(a, b) for a, b in zip(rest_g, rest_w)):
        return
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                         f"expected but absent: {rest_w[:5]}; unexpected: {rest_g[:5]}")
