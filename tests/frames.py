"""Comparing a Spark result with reference rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 5))
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (2, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    normed = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(normed, key=lambda r: tuple(_key(x) for x in r))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    a = sorted_rows(actual)
    e = sorted_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i} differs:\n  got      {x}\n  expected {y}"


def assert_frame_matches_sql(df: DataFrame, con, sql: str) -> None:
    """The Spark result has the SQL result's columns, in order, and its rows."""
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows(spark_rows(df), expected)
