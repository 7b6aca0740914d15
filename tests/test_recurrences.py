"""Recurrence indicators against plain per-symbol Python loops written from
their definitions (no code shared with the scan kernels)."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from tickframe.plans import history


def _ema(xs, n, start=0, alpha=None):
    a = alpha if alpha is not None else 2.0 / (n + 1)
    out, y = [], None
    for i, x in enumerate(xs):
        if x is None or (y is None and i < start):
            out.append(None)
            continue
        y = x if y is None else y + a * (x - y)
        out.append(y)
    return out


def _wilder(xs, n):
    out, y, acc = [], None, []
    for x in xs:
        if x is None:
            out.append(None)
            continue
        if y is None:
            acc.append(x)
            if len(acc) == n:
                y = sum(acc) / n
                out.append(y)
            else:
                out.append(None)
            continue
        y = y + (x - y) / n
        out.append(y)
    return out


def _wilder_sum(xs, n):
    out, y, acc = [], None, []
    for x in xs:
        if x is None:
            out.append(None)
            continue
        if y is None:
            acc.append(x)
            if len(acc) == n - 1:
                y = sum(acc)
                out.append(y)
            else:
                out.append(None)
            continue
        y = y * (n - 1) / n + x
        out.append(y)
    return out


def _lag(xs, k):
    return [None] * k + xs[:-k] if k else list(xs)


def _sub(a, b):
    return None if a is None or b is None else a - b


def _div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def _frame(xs, n, fn):
    out = []
    for i in range(len(xs)):
        win = xs[max(0, i - n + 1): i + 1]
        out.append(fn(win) if len(win) == n and all(v is not None for v in win) else None)
    return out


def _pstd(win):
    m = sum(win) / len(win)
    return math.sqrt(sum((v - m) ** 2 for v in win) / len(win))


def _series(g: pd.DataFrame):
    def col(c):
        return [None if pd.isna(v) else float(v) for v in g[c]]

    return col("high"), col("low"), col("close"), col("adj_close"), col("volume")


def test_small_vectors():
    """Hand-checked values for n = 3 (close 10, 12, 11, 14, 13, 16)."""
    xs = [10.0, 12.0, 11.0, 14.0, 13.0, 16.0]
    assert [round(v, 4) for v in _ema(xs, 3)] == [10, 11, 11, 12.5, 12.75, 14.375]
    assert [None if v is None else round(v, 4) for v in _wilder(xs, 3)] == [None, None, 11, 12, 12.3333, 13.5556]
