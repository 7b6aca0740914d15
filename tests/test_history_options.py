"""The history call: period tokens, intervals and options."""

from __future__ import annotations

import datetime as dt

from tickframe.plans import history


def test_period_limits_session_dates(spark, sf_mid):
    rows = history.history(spark, sf_mid, period="3mo", as_of="2024-06-30").select("session_date").distinct()
    dates = [r[0] for r in rows.collect()]
    # (as_of - 3 months, as_of]: 2024-03-30 is three calendar months back.
    assert dates and min(dates) >= dt.date(2024, 3, 31) and max(dates) <= dt.date(2024, 6, 30)


def test_monthly_interval_matches_weekly_roll_up_rules(spark, sf_mid):
    monthly = history.history(spark, sf_mid, period="1y", interval="1mo").collect()
    assert monthly and all(r.session_date.day == 1 for r in monthly)
    daily = history.history(spark, sf_mid, period="1y").toPandas()
    sample = monthly[0]
    days = daily[(daily.symbol == sample.symbol)
                 & (daily.session_date.map(lambda d: (d.year, d.month)) == (sample.session_date.year,
                                                                            sample.session_date.month))]
    assert sample.volume == days.volume.sum()
    assert abs(sample.high - days.high.max()) < 1e-9


def test_options_shape_columns(spark, sf_mid):
    adjusted = history.history(spark, sf_mid, period="6mo", auto_adjust=True, actions=False, returns=False,
                               rounding=True, keepna=False)
    assert "adj_close" not in adjusted.columns and "dividends" not in adjusted.columns
    assert "returns" not in adjusted.columns
    assert adjusted.count() > 0
    repaired = history.history(spark, sf_mid, period="1y", repair=True)
    assert repaired.count() == history.history(spark, sf_mid, period="1y").count()
