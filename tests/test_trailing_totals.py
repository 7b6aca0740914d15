"""Trailing sums, counts and means against plain per-symbol loops over the same
built rows.

The rows mix huge and infinite values, NULLs, zeros and long flat stretches after
large values, where a running total could leave a residue instead of an exact sum.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators.indicators import frames


def _rows():
    rng = random.Random(7)
    out = []
    base = dt.datetime(2020, 1, 1)
    for sym, length in (("AAA", 300), ("BBB", 40), ("CCC", 3)):
        for i in range(length):
            r = rng.random()
            if r < 0.08:
                x = None
            elif 100 <= i < 160:
                x = 0.0
            elif r < 0.15:
                x = 0.0
            else:
                x = rng.uniform(-1e6, 1e6) if i < 100 else rng.uniform(0.001, 3.0)
            out.append((sym, base + dt.timedelta(days=i), x))
    return out


def _expected(rows, n):
    by_symbol = {}
    for sym, ts, x in rows:
        by_symbol.setdefault(sym, []).append((ts, x))
    want = {}
    for sym, series in by_symbol.items():
        series.sort()
        for i, (ts, _) in enumerate(series):
            frame = [x for _, x in series[max(0, i - n + 1): i + 1] if x is not None]
            want[(sym, ts)] = (len(frame), sum(frame) if frame else None, bool(frame) and not any(frame))
    return want


@pytest.mark.parametrize("n", [1, 5, 20, 64])
def test_trailing_sum_and_count_match_loops(spark, n):
    rows = _rows()
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, x double").repartition(3)
    got = df.select(
        "symbol", "ts",
        frames.trailing_count(F.col("x"), n).alias("count"),
        frames.trailing_sum(F.col("x"), n).alias("total"),
    ).collect()
    want = _expected(rows, n)
    assert len(got) == len(want)
    for r in got:
        count, total, all_zero = want[(r["symbol"], r["ts"])]
        assert r["count"] == count
        if total is None:
            assert r["total"] is None
        elif all_zero:
            assert r["total"] == 0.0, r
        else:
            assert r["total"] == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_flat_frames_sum_to_exact_zero(spark):
    """After large values, a frame of zeros sums to exactly 0, so a ratio over
    it is NULL rather than a rounding residue blown up."""
    rows = [("AAA", dt.datetime(2020, 1, 1) + dt.timedelta(days=i), 1e9 / (i + 3) if i < 50 else 0.0)
            for i in range(80)]
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, x double")
    out = df.select("ts", frames.trailing_sum(F.col("x"), 10).alias("s")).orderBy("ts").collect()
    assert all(r["s"] == 0.0 for r in out[60:])


def test_huge_and_infinite_values_leave_with_their_frame(spark):
    """Prices made up for the test, two of them impossible."""
    prices = [float(100 + i % 7) for i in range(400)]
    prices[60], prices[130] = 1e300, float("inf")
    df = spark.createDataFrame([("A", dt.datetime(2020, 1, 1) + dt.timedelta(days=i), p) for i, p in enumerate(prices)], "symbol string, ts timestamp, adj_close double")
    df = frames.with_long_means(df, "adj_close", {"m1": 1, "m50": 50, "m63": 63})
    got = df.withColumn("m20", frames.frame_mean(F.col("adj_close"), 20)).orderBy("ts").collect()
    for n in (1, 20, 50, 63):
        for i, r in enumerate(got):
            want = sum(prices[i - n + 1 : i + 1]) / n if i + 1 >= n else None
            assert r[f"m{n}"] == (want if want is None else pytest.approx(want, rel=1e-13)), (n, i)


@pytest.mark.parametrize("n", [3, 20, 70])
def test_weighted_average_matches_loop(spark, n):
    """Both forms of the weighted average (lag terms for short frames, a
    collected frame for long ones) against a plain loop."""
    rows = _rows()
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, x double").repartition(3)
    got = {(r["symbol"], r["ts"]): r["w"] for r in df.select("symbol", "ts", frames.frame_wma(F.col("x"), n).alias("w")).collect()}
    by_symbol = {}
    for sym, ts, x in rows:
        by_symbol.setdefault(sym, []).append((ts, x))
    for sym, series in by_symbol.items():
        series.sort()
        for i, (ts, _) in enumerate(series):
            frame = [x for _, x in series[max(0, i - n + 1): i + 1]]
            if len(frame) < n or any(x is None for x in frame):
                assert got[(sym, ts)] is None
            else:
                want = sum(x * (k + 1) for k, x in enumerate(frame)) / (n * (n + 1) / 2)
                assert got[(sym, ts)] == pytest.approx(want, rel=1e-9, abs=1e-6)
