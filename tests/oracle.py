"""Running reference SQL in DuckDB and comparing results with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from velostar.schemas import SOURCE_SCHEMAS


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every source table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, type(v).__name__,
                  round(v, 6) if isinstance(v, float) else v) for v in row)


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9) -> None:
    """Equal multisets of rows (or equal sequences when ``ordered``); floats compared
    with a relative tolerance, decimals exactly as floats."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            elif isinstance(u, dt.datetime) and isinstance(v, dt.datetime):
                assert u.replace(tzinfo=None) == v.replace(tzinfo=None), (x, y)
            else:
                assert u == v, (x, y)
