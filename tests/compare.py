"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str) and not isinstance(v, pd.Timestamp):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else \
            pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Same columns, same multiset of rows (floats within ``rel``)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        ok = all(_close(p, q, rel) for p, q in zip(x, y))
        assert ok, f"row {i} differs:\n actual   {x}\n expected {y}"
