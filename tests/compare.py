"""Helpers to compare a Spark result with DuckDB rows as multisets, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("shop_events", "event_uploads", "scenario_grid", "report_requests")


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(r[names.index(c)] for c in columns) for r in rel.fetchall()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{v:.6g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (1, v.isoformat())
    return (1, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return b is None or (isinstance(b, float) and math.isnan(b))
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=lambda r: tuple(_key(v) for v in r))
    e = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a, e)):
        bad = [j for j, (u, v) in enumerate(zip(x, y)) if not _close(u, v)]
        assert not bad, f"{label}: row {i} differs in columns {bad}: {x} != {y}"
