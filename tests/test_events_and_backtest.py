"""Earnings reactions, backtests, option chains and ratios against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tickframe.operators.backtest import signal_backtest
from tickframe.operators.events import earnings_reaction
from tickframe.operators.valuation import valuation_ratios
from tickframe.sources.earnings import earnings_dates
from tickframe.sources.options import chain_by_expiry

T0 = dt.datetime(2024, 1, 1)


def test_reactions_equal_a_search_per_announcement(spark):
    rng = random.Random(1)
    bars = [(s, T0 + dt.timedelta(hours=h), float(rng.randint(1, 99))) for s in "AB" for h in sorted(rng.sample(range(200), 40))]
    news = [(s, T0 + dt.timedelta(hours=rng.randint(-5, 210)), rng.choice([None, 0.1])) for s in "ABC" for _ in range(60)]
    got = earnings_reaction(spark.createDataFrame(news, "symbol string, earnings_date timestamp, surprise double"),
                            spark.createDataFrame(bars, "symbol string, ts timestamp, close double")).collect()

    def expected(symbol, at, surprise):
        own = [(t, c) for s, t, c in bars if s == symbol]
        before = max((b for b in own if b[0] <= at), default=(None, None))[1]
        after = min((b for b in own if b[0] > at), default=(None, None))[1]
        return symbol, at, surprise, before, after, after / before - 1 if before and after else None

    assert sorted(map(tuple, got), key=str) == sorted((expected(*n) for n in news), key=str)


def backtest(prices, fast, slow):
    """One symbol's result, row by row."""
    mean = lambda i, n: sum(prices[i - n + 1 : i + 1]) / n if i + 1 >= n else None
    worth = peak = hold = 1.0
    trades, fall, before = 0, 0.0, False
    for i in range(1, len(prices)):
        f, s = mean(i - 1, fast), mean(i - 1, slow)
        held = f is not None and s is not None and f > s and not math.isclose(f, s, rel_tol=1e-12)
        if i >= slow:
            trades += held and not before
            hold *= prices[i] / prices[i - 1]
            worth *= prices[i] / prices[i - 1] if held else 1.0
            peak = max(peak, worth)
            fall = max(fall, 1 - worth / peak)
        before = held
    return len(prices) - slow, trades, worth - 1, hold - 1, fall


@pytest.mark.parametrize("fast, slow", [(3, 8), (5, 20), (8, 3)])
def test_backtest_equals_a_loop_per_symbol(spark, fast, slow):
    rng = random.Random(fast)
    series = {s: [100.0 * math.exp(rng.gauss(0, 0.3)) for _ in range(n)] for s, n in {"A": 150, "B": slow, "C": slow + 1, "D": 90}.items()}
    series["flat"] = [7.3] * 60
    series["falls"] = [float(100 - i) for i in range(60)]
    rows = [(s, T0 + dt.timedelta(days=i), p) for s, ps in series.items() for i, p in enumerate(ps)]
    got = {r["symbol"]: tuple(r)[1:] for r in signal_backtest(spark.createDataFrame(rows, "symbol string, ts timestamp, price double"), fast, slow).collect()}
    want = {s: backtest(ps, fast, slow) for s, ps in series.items() if len(ps) > slow}
    assert got.keys() == want.keys()
    for s in want:
        assert got[s] == pytest.approx(want[s], rel=1e-9, abs=1e-12), s


def test_option_chain_of_one_expiry(spark):
    columns = ("symbol string, contract_symbol string, side string, expiration date, strike double, last_trade_date timestamp, last_price double, bid double, ask double, "
               "change double, percent_change double, volume long, open_interest long, implied_volatility double, in_the_money boolean, contract_size string, currency string, fetched_at timestamp")

    def contract(symbol, name, day, trade, fetched):
        return (symbol, name, "call", dt.date(2024, 7, day), 1.0, trade, *[1.0] * 5, 1, 1, 0.2, True, "REGULAR", "USD", dt.datetime(2024, 6, fetched))

    summer = dt.datetime(2024, 7, 1, 3, 5, 9)
    rows = [contract("A", "old", 1, summer, 1), contract("A", "a", 12, summer, 2), contract("A", "b", 19, dt.datetime(2024, 1, 1, 3, 5, 9), 2), contract("B", "c", 19, summer, 1)]
    contracts = spark.createDataFrame(rows, columns)
    prices = spark.createDataFrame([("A", 12.5)], "symbol string, regular_market_price double")
    pick = lambda df: sorted(tuple(r) for r in df.select("contract_symbol", "last_trade_local", "underlying_price").collect())
    assert pick(chain_by_expiry(contracts, prices)) == [("a", "2024-07-01 03:05:09", 12.5), ("c", "2024-07-01 03:05:09", None)]
    assert pick(chain_by_expiry(contracts, prices, dt.date(2024, 7, 19), "America/New_York")) == [("b", "2023-12-31 22:05:09", 12.5), ("c", "2024-06-30 23:05:09", None)]


def test_ratios_in_the_currency_of_the_statements(spark):
    day, fetched = dt.date(2024, 6, 30), dt.datetime(2024, 8, 1)
    figures = [("trailing", "TotalRevenue", 200.0), ("trailing", "NetIncome", -20.0), ("trailing", "FreeCashFlow", 10.0), ("quarterly", "StockholdersEquity", 0.0)]
    facts = [(s, f, m, day, v, c, fetched) for s, c in (("A", "USD"), ("P", "GBP"), ("X", "EUR"), ("N", "USD")) for f, m, v in figures]
    facts += [("A", "trailing", "NetIncome", dt.date(2024, 9, 30), None, "USD", fetched), ("A", "annual", "NetIncome", dt.date(2024, 12, 31), 5.0, "USD", fetched), ("Z", "annual", "Other", day, None, "USD", fetched)]
    got = valuation_ratios(
        spark.createDataFrame(facts, "symbol string, freq string, metric string, as_of date, value double, currency string, fetched_at timestamp"),
        spark.createDataFrame([(s, 1000.0) for s in "APX"], "symbol string, market_cap double"),
        spark.createDataFrame([("A", "USD"), ("P", "GBp"), ("X", "USD")], "symbol string, currency string")).collect()
    rows = {r["symbol"]: tuple(r)[1:] for r in got}
    assert rows["A"] == pytest.approx((1000.0, 200.0, -20.0, 10.0, 0.0, -50.0, 5.0, 0.01, -0.1, None))
    assert rows["P"][0] == 10.0 and rows["X"][0] is None and rows["N"][:2] == (None, 200.0)
    assert rows["Z"] == (None,) * 10


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_earnings_dates_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        page = "<table><tr><th>Earnings Date</th><th>EPS Estimate</th></tr><tr><td>2024-01-25 16:30:00 EST</td><td>-</td></tr></table>"
        rows = spark.createDataFrame([(1, "A", "earnings", "", T0, 200, page)], "response_id long, symbol string, endpoint string, request string, fetched_at timestamp, http_status int, body string")
        assert earnings_dates(rows).selectExpr("unix_seconds(earnings_date)").first()[0] == 1706218200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
