"""Blocked pairwise correlation against a brute-force pandas computation."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np

from tickframe.operators import correlation
from tickframe.operators.correlation import return_correlation


def _brute(rows, min_common):
    by_symbol = {}
    for s, d, x in rows:
        if x is not None:
            by_symbol.setdefault(s, {})[d] = x
    out = {}
    for a, b in itertools.combinations(sorted(by_symbol), 2):
        common = sorted(set(by_symbol[a]) & set(by_symbol[b]))
        if len(common) < min_common:
            continue
        xa = np.array([by_symbol[a][d] for d in common])
        xb = np.array([by_symbol[b][d] for d in common])
        if xa.std() == 0 or xb.std() == 0:
            out[(a, b)] = (len(common), None)
        else:
            out[(a, b)] = (len(common), float(np.corrcoef(xa, xb)[0, 1]))
    return out


def test_blocked_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    start = dt.date(2024, 1, 1)
    rows = []
    symbols = [f"S{i:02d}" for i in range(11)]
    for k, s in enumerate(symbols):
        for day in range(90):
            if (day + k) % 7 == 0:
                continue
            x = None if (day * k) % 23 == 5 else float(rng.normal(0, 0.02))
            rows.append((s, start + dt.timedelta(days=day), x))
    # A flat series (zero variance) and one with too few common dates.
    rows += [("FLAT", start + dt.timedelta(days=d), 0.01) for d in range(90)]
    rows += [("SHORT", start + dt.timedelta(days=d), float(d % 5)) for d in range(30)]
    df = spark.createDataFrame(rows, "symbol string, session_date date, x double")
    want = _brute(rows, 60)
    for block_size in (2, 5, 1000):
        got = {
            (r.symbol_a, r.symbol_b): (r.n_common, r.correlation)
            for r in return_correlation(df, 60, block_size=block_size).collect()
        }
        assert set(got) == set(want), block_size
        for key, (n, c) in want.items():
            assert got[key][0] == n
            if c is None:
                assert got[key][1] is None, key
            else:
                assert math.isclose(got[key][1], c, rel_tol=1e-9, abs_tol=1e-12), key
    assert all(key[0] != "SHORT" and key[1] != "SHORT" for key in want)
    assert any("FLAT" in key for key in want)


def test_more_symbols_do_not_send_returns_more_often():
    assert correlation.block_count(600, 2048) == correlation.block_count(30_000, 2048)
    assert correlation.block_count(400_000, 2048) * 2048 >= 400_000
