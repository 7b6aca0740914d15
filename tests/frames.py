"""Comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df[list(cols)].itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
            and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
        )
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return a == b
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if not isinstance(a, dt.datetime) or not isinstance(b, dt.datetime):
            return str(a)[:10] == str(b)[:10] and str(b)[10:].strip(" 0:") == "" and str(a)[10:].strip(" 0:") == ""
        return a == b
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key, rel=1e-6, abs_=1e-6, limit=5):
    """Same columns, same rows (matched on ``key``), values equal within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(want.columns)
    key_idx = [cols.index(k) for k in key]
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key([r[i] for i in key_idx]))
    w = sorted(rows_of(want, cols), key=lambda r: _sort_key([r[i] for i in key_idx]))
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = []
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if not _close(a, b, rel, abs_):
                bad.append((c, [rg[i] for i in key_idx], a, b))
                break
        if len(bad) >= limit:
            break
    assert not bad, f"mismatches (column, key, got, want): {bad}"
