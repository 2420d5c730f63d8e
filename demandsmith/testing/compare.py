"""Comparing a Spark result with reference SQL evaluated by DuckDB.

Rows are compared as multisets: both sides are normalised (dates to ISO
text, arrays to tuples, NaN to None) and sorted, and doubles match within a
relative tolerance.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections.abc import Iterable

PLANNING_TABLES = ("site_sales", "segment_overrides", "dated_events", "offset_events",
                   "cut_requests", "saved_plan", "strategic_skus")


def duckdb_rows(folder: str, sql: str, tables: Iterable[str] = PLANNING_TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x))
                 for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _round_key(row, digits=6):
    out = []
    for x in row:
        if isinstance(x, float) and not isinstance(x, bool):
            out.append((1, f"{x:.{digits}g}"))
        elif x is None:
            out.append((0, ""))
        else:
            out.append((1, str(x)))
    return tuple(out)


def compare_rows(left, right, rel: float = 1e-9):
    """Returns a list of differences between two row collections; empty when equal."""
    a = sorted((tuple(_norm(x) for x in r) for r in left), key=_round_key)
    b = sorted((tuple(_norm(x) for x in r) for r in right), key=_round_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) > 10:
                break
    return problems


def compare_with_sql(df, folder: str, sql: str, rel: float = 1e-9):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in df.select(*cols).collect()] if set(cols) <= set(df.columns) else None
    if got is None:
        return [f"columns differ: spark {df.columns} vs sql {cols}"]
    return compare_rows(got, expected, rel)
