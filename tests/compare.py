"""Frame comparison used by the tests: order-insensitive, floats within tolerance."""
from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6)))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rtol=1e-6, atol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return bool(np.isclose(float(a), float(b), rtol=rtol, atol=atol))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, key=None, rtol=1e-6, atol=1e-6):
    """Assert equal row multisets; rows are matched after sorting on ``key`` (or all columns)."""
    cols = list(want.columns)
    assert list(got.columns) == cols, f"columns {list(got.columns)} != {cols}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key:
        idx = [cols.index(k) for k in key]
        def sk(r):
            return _key([r[i] for i in idx]) + _key(r)
    else:
        sk = _key
    g.sort(key=sk)
    w.sort(key=sk)
    for a, b in zip(g, w):
        if not all(_close(x, y, rtol, atol) for x, y in zip(a, b)):
            raise AssertionError(f"row mismatch:\n got  {a}\n want {b}")
