"""Price repair: planted errors in clean synthetic bars are undone, and clean
bars are left alone.  All bars here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickframe.operators import repair
from tickframe.plans.repair import repair_history

N = 80
START = dt.datetime(2024, 1, 2, 14, 30)


def clean_rows(symbol: str, base: float, ratio: float = 0.98):
    rows = []
    for i in range(N):
        close = round(base * (1 + 0.01 * math.sin(i / 5.0)) + 0.05 * i, 2)
        open_ = round(close * 0.995, 2)
        high = round(max(open_, close) * 1.01, 2)
        low = round(min(open_, close) * 0.99, 2)
        rows.append(
            {
                "symbol": symbol,
                "ts": START + dt.timedelta(days=i),
                "session_date": (START + dt.timedelta(days=i)).date(),
                "open": open_,
                "high": high,
                "low": low,
                "close": close,
                "adj_close": round(close * ratio, 4),
                "volume": 1000 * (10 + i % 7),
                "dividends": 0.0,
                "capital_gains": 0.0,
                "stock_splits": 0.0,
            }
        )
    return rows


SCHEMA = (
    "symbol string, ts timestamp, session_date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, dividends double, capital_gains double, stock_splits double"
)
PRICES = ("open", "high", "low", "close", "adj_close")


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition("symbol")


def by_key(df):
    return {(r["symbol"], r["ts"]): r.asDict() for r in df.collect()}


def assert_restored(got, want_rows, cols=PRICES + ("volume",)):
    for w in want_rows:
        g = got[(w["symbol"], w["ts"])]
        for c in cols:
            assert g[c] == pytest.approx(w[c], rel=1e-9, abs=1e-9), (w["symbol"], w["ts"], c, g[c], w[c])


def test_unit_mixups_fix_isolated_cells(spark):
    a, b, c = clean_rows("AAA", 50.0), clean_rows("BBB", 80.0), clean_rows("CCC", 20.0)
    bad_a = [dict(r) for r in a]
    bad_a[30]["high"] *= 100
    bad_b = [dict(r) for r in b]
    bad_b[50]["close"] /= 100
    got = by_key(repair.unit_mixups(frame(spark, bad_a + bad_b + c)))
    assert_restored(got, a + b + c)
    flagged = {k for k, r in got.items() if r["repaired"]}
    assert flagged == {("AAA", a[30]["ts"]), ("BBB", b[50]["ts"])}


def test_mixed_up_adjusted_closes_of_old_bars(spark):
    """Adjusted closes far below the close, as dividends leave them over the years."""
    a = clean_rows("AAA", 50.0, ratio=0.6)
    bad = [dict(r) for r in a]
    for i, times in ((0, 100), (30, 100), (31, 0.01), (50, 0.01), (len(a) - 1, 100)):
        bad[i]["adj_close"] *= times
    bad[70]["close"] *= 100
    assert_restored(by_key(repair.unit_mixups(frame(spark, bad))), a)


def test_unit_switch_rescales_to_newest_unit(spark):
    a, c = clean_rows("AAA.L", 50.0), clean_rows("CCC", 20.0)
    bad = [dict(r) for r in a]
    for r in bad[:40]:
        for p in PRICES:
            r[p] *= 100
        r["volume"] //= 100
    # A zero close between the units neither makes nor breaks a step.
    bad[45]["close"] = 0.0
    want = [dict(r) for r in a]
    want[45]["close"] = 0.0
    got = by_key(repair.unit_switch(frame(spark, bad + c)))
    assert_restored(got, want + c)
    assert sum(r["repaired"] for r in got.values()) == 40


def test_bad_split_undoes_missed_adjustment(spark):
    a, c = clean_rows("AAA", 50.0), clean_rows("CCC", 20.0)
    bad = [dict(r) for r in a]
    bad[50]["stock_splits"] = 2.0
    for r in bad[:50]:
        for p in PRICES:
            r[p] *= 2
        r["volume"] //= 2
    want = [dict(r) for r in a]
    got = by_key(repair.bad_split(frame(spark, bad + c)))
    assert_restored(got, want + c)
    assert sum(r["repaired"] for r in got.values()) == 50


def test_bad_split_needs_a_later_bar(spark):
    a = clean_rows("AAA", 50.0)
    bad = [dict(r) for r in a]
    bad[-1]["stock_splits"] = 2.0
    for r in bad[:-1]:
        for p in PRICES:
            r[p] *= 2
    got = by_key(repair.bad_split(frame(spark, bad)))
    assert not any(r["repaired"] for r in got.values())


def test_missing_dividend_adjustment_applied(spark):
    a = clean_rows("AAA", 50.0, ratio=1.0)
    a[60]["dividends"] = 0.5
    factor = 1 - 0.5 / a[59]["close"]
    got = by_key(repair.missing_dividend_adjust(frame(spark, a)))
    for i, r in enumerate(a):
        g = got[("AAA", r["ts"])]
        want = r["adj_close"] * factor if i < 60 else r["adj_close"]
        assert g["adj_close"] == pytest.approx(want, rel=1e-12)
        assert g["repaired"] == (i < 60)


def test_dividend_already_adjusted_is_left_alone(spark):
    a = clean_rows("AAA", 50.0, ratio=0.97)
    a[60]["dividends"] = 0.5
    got = by_key(repair.missing_dividend_adjust(frame(spark, a)))
    assert not any(r["repaired"] for r in got.values())


def test_zero_cells_refilled_from_finer_bars(spark):
    a = clean_rows("AAA", 50.0)
    bad = [dict(r) for r in a]
    bad[10]["close"] = 0.0
    bad[11]["open"] = None
    bad[12]["volume"] = 0
    fine = [
        (r["symbol"], r["session_date"], r["open"], r["high"], r["low"], r["close"], r["volume"], 40)
        for r in a[5:20]
    ]
    fine_df = spark.createDataFrame(
        fine, "symbol string, session_date date, f_open double, f_high double, f_low double, f_close double, "
        "f_volume bigint, f_count bigint"
    )
    got = by_key(repair.reconstruct_intervals(repair.zero_flags(frame(spark, bad)), fine_df))
    assert_restored(got, a, cols=("open", "high", "low", "close", "volume"))
    assert got[("AAA", a[10]["ts"])]["adj_close"] == pytest.approx(a[10]["adj_close"], rel=1e-3)
    assert {k for k, r in got.items() if r["repaired"]} == {("AAA", a[i]["ts"]) for i in (10, 11, 12)}


def test_each_cell_takes_the_finest_source_that_covers_it(spark):
    """Prints cover ten days; hourly bars cover all but are in another split unit."""
    a = clean_rows("AAA", 50.0)
    bad = [dict(r) for r in a]
    bad[10]["close"] = bad[40]["close"] = bad[41]["high"] = 0.0
    bad[42]["volume"] = None
    bad[60] |= {c: a[60]["close"] for c in PRICES[:4]} | {"stock_splits": 4.0}  # no range on the day of a split
    bad[61] |= {c: a[61]["close"] for c in PRICES[:4]}
    schema = "symbol string, session_date date, f_open double, f_high double, f_low double, f_close double, f_volume bigint, f_count bigint"

    def source(rows, unit, off=1.0):
        return spark.createDataFrame([(r["symbol"], r["session_date"], *[r[c] * unit * off for c in PRICES[:4]], round(r["volume"] / unit), 7) for r in rows], schema)

    fixed = repair.reconstruct_intervals(repair.zero_flags(frame(spark, bad)), source(a[5:15], 1.0), source(a, 0.25, off=1.0001))
    got = by_key(fixed)
    close = lambda i: got[("AAA", a[i]["ts"])]["close"]
    assert close(10) == pytest.approx(a[10]["close"], rel=1e-12)
    assert close(40) == pytest.approx(a[40]["close"] * 1.0001, rel=1e-9)
    assert got[("AAA", a[41]["ts"])]["high"] == pytest.approx(a[41]["high"] * 1.0001, rel=1e-9)
    assert got[("AAA", a[42]["ts"])]["volume"] == a[42]["volume"]
    assert got[("AAA", a[60]["ts"])]["high"] == pytest.approx(a[60]["high"] * 1.0001, rel=1e-9)
    assert got[("AAA", a[61]["ts"])]["high"] == a[61]["close"]
    assert {k for k, r in got.items() if r["repaired"]} == {("AAA", a[i]["ts"]) for i in (10, 40, 41, 42, 60)}


def test_zero_cells_without_finer_bars_stay(spark):
    a = clean_rows("AAA", 50.0)
    bad = [dict(r) for r in a]
    bad[70]["close"] = 0.0
    fine_df = spark.createDataFrame(
        [("AAA", a[5]["session_date"], a[5]["open"], a[5]["high"], a[5]["low"], a[5]["close"], a[5]["volume"], 3)],
        "symbol string, session_date date, f_open double, f_high double, f_low double, f_close double, "
        "f_volume bigint, f_count bigint",
    )
    got = by_key(repair.reconstruct_intervals(repair.zero_flags(frame(spark, bad)), fine_df))
    assert got[("AAA", a[70]["ts"])]["close"] == 0.0
    assert not any(r["repaired"] for r in got.values())


def test_whole_chain_on_clean_bars_changes_nothing(spark):
    rows = clean_rows("AAA", 50.0) + clean_rows("BBB", 10.0) + clean_rows("CCC", 300.0)
    fine_df = spark.createDataFrame(
        [], "symbol string, session_date date, f_open double, f_high double, f_low double, f_close double, "
        "f_volume bigint, f_count bigint"
    )
    got = by_key(repair_history(frame(spark, rows), fine_df))
    assert_restored(got, rows)
    assert not any(r["repaired"] for r in got.values())


def test_whole_chain_fixes_each_planted_error(spark):
    a, b, c = clean_rows("AAA", 50.0), clean_rows("BBB", 80.0), clean_rows("CCC", 20.0, ratio=1.0)
    bad_a = [dict(r) for r in a]
    for r in bad_a[:30]:
        for p in PRICES:
            r[p] *= 100
        r["volume"] //= 100
    bad_b = [dict(r) for r in b]
    bad_b[40]["low"] /= 100
    c[60]["dividends"] = 0.4
    factor = 1 - 0.4 / c[59]["close"]
    want_c = [dict(r, adj_close=r["adj_close"] * factor) if i < 60 else dict(r) for i, r in enumerate(c)]
    fine_df = spark.createDataFrame(
        [], "symbol string, session_date date, f_open double, f_high double, f_low double, f_close double, "
        "f_volume bigint, f_count bigint"
    )
    got = by_key(repair_history(frame(spark, bad_a + bad_b + c), fine_df))
    assert_restored(got, a + b + want_c)
