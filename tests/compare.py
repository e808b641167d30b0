"""Helpers to compare a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FEED_TABLES = ["trip_records", "legacy_trip_records", "taxi_zones", "payment_types", "holidays", "run_requests",
               "lineitem"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sortable(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    return str(v)


def _key(row):
    return tuple((0, "") if v is None else (1, _sortable(v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows, floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
