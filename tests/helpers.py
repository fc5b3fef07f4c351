"""Comparison helpers for tests."""

from __future__ import annotations

import math

import numpy as np


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canon(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded and NaN as None."""
    out = [tuple(_cell(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return canon([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list[tuple]:
    return canon(con.sql(sql).fetchall())
