"""Row comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from mortalis.sources.tables import REGISTER_TABLES

TOLERANCE = 1e-9


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each register table of ``base_dir`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in REGISTER_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def diff_rows(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row sets compared as multisets (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {dict(zip(columns, ra))}\nduck  {dict(zip(columns, rb))}")
            if len(problems) > 3:
                break
    return problems
