"""Actions on closed days before a requested range, and values that do not parse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.operators.history import price_history
from tickframe.operators.repair import unit_switch
from tickframe.sources.payloads import unwrap

UTC = dt.timezone.utc


def _bars(spark):
    days = [dt.datetime(2024, 3, d, 14, 30, tzinfo=UTC) for d in (7, 8, 11, 12)]  # Thursday, Friday, Monday, Tuesday
    rows = [("AAA", t, 10.0, 11.0, 9.0, 10.0, 10.0, 100, t) for t in days]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, adj_close double, volume bigint, fetched_at timestamp")


def test_weekend_dividend_survives_a_range_that_starts_on_monday(spark):
    instruments = spark.createDataFrame([("AAA", "America/New_York")], "symbol string, timezone string")
    events = [("AAA", dt.datetime(2024, 3, d, 14, 30, tzinfo=UTC), "dividend", v) for d, v in ((8, 1.0), (9, 0.5))]
    actions = spark.createDataFrame(events, "symbol string, ts timestamp, kind string, value double")
    rows = price_history(_bars(spark), actions, instruments, start="2024-03-11").orderBy("ts").collect()
    assert [(r["session_date"].day, r["dividends"]) for r in rows] == [(11, 0.5), (12, 0.0)]


def test_objects_never_become_text(spark):
    docs = spark.createDataFrame([('{"x": {}}',), ('{"x": {"raw": null}}',), ('{"x": {"raw": "a"}}',), ('{"x": "b"}',)], "body string")
    got = docs.select(unwrap(F.try_parse_json("body"), "$.x", "string").alias("x")).collect()
    assert [r["x"] for r in got] == [None, None, "a", "b"]


def test_no_repair_frame_runs_to_the_last_row(spark):
    plan = unit_switch(_bars(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedfollowing" not in plan.lower()
