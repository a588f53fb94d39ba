"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected) -> tuple[bool, str]:
    a, b = normalised(got), normalised(expected)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: {x} != {y}"
    return True, ""


def assert_same(df: DataFrame, duck_rows, columns=None):
    """Rows of ``df`` equal ``duck_rows`` up to order and float rounding."""
    if columns is not None:
        assert df.columns == list(columns), df.columns
    ok, why = same_rows([tuple(r) for r in df.collect()], duck_rows)
    assert ok, why
