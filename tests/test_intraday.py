"""Half-hourly history from chart responses that are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tickframe.plans.intraday import intraday_history

#: 2024-03-08 and 2024-03-11 are the trading days around the change to daylight saving in New York:
#: regular hours begin at 14:30 UTC on the first and at 13:30 UTC on the second.
FRIDAY, MONDAY = 1709908200, 1710163800
DAY = 6.5 * 3600


def response(i, fetched, symbol="A", stamps=(), closes=None, events=None, periods=None, zone="America/New_York", **meta):
    closes = closes or [float(k + 1) for k in range(len(stamps))]
    quote = {"open": closes, "high": [c and c + 1 for c in closes], "low": [c and c - 1 for c in closes], "close": closes, "volume": [None if c is None else 10 for c in closes]}
    result = {"meta": {"symbol": symbol, "dataGranularity": "15m", "exchangeTimezoneName": zone, **meta}, "timestamp": list(stamps), "indicators": {"quote": [quote]}}
    if periods:
        result["meta"]["tradingPeriods"] = [[{"start": s, "end": int(s + DAY), "gmtoffset": off}] for s, off in periods]
    if events:
        result["events"] = events
    return (i, symbol, "chart", "interval=15m", dt.datetime(2024, 4, fetched), 200, json.dumps({"chart": {"result": [result], "error": None}}))


def tuples(df):
    return sorted((r["symbol"], int(r["ts"].replace(tzinfo=dt.timezone.utc).timestamp()), *r[2:]) for r in df.collect())


def test_written_history_is_replaced(spark, sf_mid):
    first = intraday_history(spark, sf_mid).toPandas()
    again = intraday_history(spark, sf_mid).toPandas()
    assert len(first) == len(again) > 0 and not again.duplicated(["symbol", "ts"]).any()
