"""The current row per key among landed responses: latest fetch, then the
greater response id, then the later array position, whichever task each copy
lands in."""

from __future__ import annotations

import datetime as dt

from tickframe.sources.payloads import latest

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 2)


def test_latest_breaks_ties_by_fetch_id_and_position(spark):
    rows = [
        # symbol, response_id, fetched_at, pos, value
        ("AAA", 1, T0, 0, "old"),
        ("AAA", 2, T1, 0, "new-low-id"),
        ("AAA", 3, T1, 0, "new-high-id"),
        ("AAA", 3, T1, 1, "new-high-id-later"),
        ("BBB", 9, T0, 5, "only"),
        ("CCC", 4, T1, 2, None),
        ("CCC", 4, T0, 7, "earlier fetch"),
    ]
    df = spark.createDataFrame(rows, "symbol string, response_id bigint, fetched_at timestamp, pos int, value string")
    spread = df.repartition(4)
    got = {r["symbol"]: (r["response_id"], r["pos"], r["value"]) for r in latest(spread, ("symbol",), "pos").collect()}
    assert got == {
        "AAA": (3, 1, "new-high-id-later"),
        "BBB": (9, 5, "only"),
        "CCC": (4, 2, None),
    }
    assert latest(df, ("symbol",), "pos").columns == df.columns


def test_latest_without_position_keeps_one_row_per_key(spark):
    rows = [("AAA", i, T0 + dt.timedelta(hours=i % 5), f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "symbol string, response_id bigint, fetched_at timestamp, value string")
    out = latest(df.repartition(8), ("symbol",)).collect()
    assert len(out) == 1
    # Latest fetch is hour 4 (ids 4, 9, ..., 199); the greatest id among them wins.
    assert out[0]["response_id"] == 199 and out[0]["value"] == "v199"
