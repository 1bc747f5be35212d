"""Helpers for tests: DuckDB views over the input tables and multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ["inspection_rows", "value_edits", "category_labels", "vehicle_registry", "inspection_numbers"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(f"{label}: rows differ; missing {missing}; unexpected {extra}")
