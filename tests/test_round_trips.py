"""Jobs without a SQL statement of their result: pivots checked by exact round
trips, approximate quantiles by their rank bound, and chart events by
hand-built responses."""

from __future__ import annotations

import bisect
import datetime as dt
import json

import pandas as pd

from tests.frames import normalise
from tickframe.operators import bars as bar_ops
from tickframe.plans import history, panel, series, statements
from tickframe.sources import tables


def test_statement_wide_round_trip(spark, sf_mid):
    long = normalise(statements.income_statement(spark, sf_mid).toPandas())
    wide = normalise(statements.statement_wide(spark, sf_mid).toPandas())
    ranks = sorted(int(c.split("_")[1]) for c in wide.columns if c.startswith("period_"))
    back = []
    for _, row in wide.iterrows():
        for k in ranks:
            if pd.notna(row[f"period_{k}"]):
                value = row[f"value_{k}"]
                back.append((row["symbol"], row["metric"], pd.Timestamp(row[f"period_{k}"]).date(),
                             None if pd.isna(value) else float(value)))
    want = [
        (r.symbol, r.metric, pd.Timestamp(r.as_of).date(), None if pd.isna(r.value) else float(r.value))
        for r in long.itertuples()
    ]
    assert sorted(back, key=str) == sorted(want, key=str)
    for symbol, g in wide.groupby("symbol"):
        periods = [g[f"period_{k}"].dropna().iloc[0] for k in ranks if g[f"period_{k}"].notna().any()]
        assert periods == sorted(periods, reverse=True), symbol


def test_panel_wide_round_trip(spark, sf_mid):
    wide = normalise(panel.panel_wide(spark, sf_mid).toPandas())
    dated = bar_ops.local_session_dates(series.current_bars(spark, sf_mid), tables.instruments(spark, sf_mid))
    daily = normalise(dated.select("symbol", "ts", "session_date", "close", "volume").toPandas())
    last = daily.sort_values("ts").groupby(["symbol", "session_date"]).tail(1)
    symbols = sorted(daily["symbol"].unique())
    assert list(wide.columns) == ["session_date"] + [f"{s}_{f}" for s in symbols for f in ("close", "volume")]
    assert wide["session_date"].is_unique
    back = {}
    for _, row in wide.iterrows():
        for s in symbols:
            back[(s, pd.Timestamp(row["session_date"]).date())] = (row[f"{s}_close"], row[f"{s}_volume"])
    for r in last.itertuples():
        c, v = back[(r.symbol, pd.Timestamp(r.session_date).date())]
        assert (pd.isna(c) and pd.isna(r.close)) or abs(c - r.close) < 1e-9
        assert (pd.isna(v) and pd.isna(r.volume)) or int(v) == int(r.volume)
    present = {(r.symbol, pd.Timestamp(r.session_date).date()) for r in last.itertuples()}
    assert all(pd.isna(c) and pd.isna(v) for k, (c, v) in back.items() if k not in present)


def test_return_quantiles_within_rank_bound(spark, sf_mid):
    got = history.approx_return_quantiles(spark, sf_mid).toPandas().set_index("symbol")
    rows = history.history_rows(spark, sf_mid).select("symbol", "returns").toPandas().dropna()
    for symbol, g in rows.groupby("symbol"):
        xs = sorted(g["returns"])
        n = len(xs)
        assert got.loc[symbol, "n"] == n
        for p, col in ((0.01, "q01"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            v = got.loc[symbol, col]
            lo, hi = bisect.bisect_left(xs, v) + 1, bisect.bisect_right(xs, v)
            assert hi >= lo, (symbol, col, v)
            nearest = min(abs(r - p * n) for r in (lo, hi)) if not (lo <= p * n <= hi) else 0
            assert nearest <= 0.01 * n + 1, (symbol, col, v, lo, hi, p * n)
    assert set(got.index) == set(rows["symbol"])


def _epoch(d: dt.datetime) -> int:
    return int(d.replace(tzinfo=dt.timezone.utc).timestamp())


def test_title_labels_keep_acronyms(spark):
    from tickframe.operators.statements import title_labels

    lines = spark.createDataFrame([("NetIncomeFromEbit",), ("EBITDA",), ("TotalRevenue",), ("Eps2Diluted",)], "metric string")
    got = {r.metric: r.label for r in title_labels(lines, acronyms=("EBIT", "EPS")).collect()}
    assert got == {
        "NetIncomeFromEbit": "Net Income From EBIT",
        "EBITDA": "Ebitda",
        "TotalRevenue": "Total Revenue",
        "Eps2Diluted": "Eps2 Diluted",
    }


def test_intraday_live_bar_folds_into_earlier(spark):
    from tickframe.operators.bars import merge_live_bar

    base = dt.datetime(2024, 11, 4, 15, 0)
    rows = [
        ("AAA", base, 10.0, 11.0, 9.0, 10.5, 10.5, 100),
        ("AAA", base + dt.timedelta(minutes=5), 10.5, 12.0, 10.0, 11.0, 11.0, 200),
        ("AAA", base + dt.timedelta(minutes=7), 11.0, 12.5, 10.8, 12.2, 12.2, 50),
        ("BBB", base, 5.0, 5.5, 4.5, 5.2, 5.2, 10),
        ("BBB", base + dt.timedelta(minutes=5), 5.2, 5.6, 5.1, 5.3, 5.3, 20),
    ]
    bars = spark.createDataFrame(
        rows, "symbol string, ts timestamp, open double, high double, low double, close double, adj_close double, volume bigint"
    )
    got = {(r.symbol, r.ts): r for r in merge_live_bar(bars, interval_seconds=300).collect()}
    assert len(got) == 4
    last = got[("AAA", base + dt.timedelta(minutes=5))]
    assert (last.open, last.high, last.low, last.close, last.volume) == (10.5, 12.5, 10.0, 12.2, 250)
    assert got[("BBB", base + dt.timedelta(minutes=5))].volume == 20
