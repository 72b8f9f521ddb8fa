"""Compare a Spark DataFrame with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("ratings", "movie_catalogue", "rating_messages", "rating_batches", "score_requests")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(df, data_dir: str, sql: str, tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Return a list of differences (empty when equal as bags of rows)."""
    cols, expected = duck_rows(data_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} vs sql {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(expected):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b, tol) for a, b in zip(g, e)):
            problems.append(f"spark {g} != sql {e}")
            if len(problems) >= limit:
                break
    return problems
