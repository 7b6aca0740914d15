"""The current-bars table, merged batch by batch on write."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators.bars import dedupe_bars
from tickframe.streaming import upsert

SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, adj_close double, volume long, fetched_at timestamp"


def rows_of(df):
    return sorted(map(str, df.select(*upsert.STORED_COLS).collect()))


def test_one_row_per_key_after_every_batch(spark, tmp_path, monkeypatch):
    rng, day = random.Random(4), dt.datetime(2024, 1, 1)
    target = str(tmp_path / "bars")

    def batch(n):
        rows = [(rng.choice("ABCDEFG"), day + dt.timedelta(days=rng.randint(0, 9)), *[float(rng.randint(1, 9))] * 5, rng.randint(1, 9), day + dt.timedelta(hours=rng.randint(0, 99)))
                for _ in range(n)]
        return spark.createDataFrame(rows, SCHEMA)

    batches = [batch(60), batch(1), batch(0), batch(40)]
    seen = None
    for b in batches + [batches[0]]:
        seen = b if seen is None else seen.unionByName(b)
        upsert.upsert_bars(b, target, buckets=4)
        stored = upsert.read_bars(spark, target)
        assert stored.groupBy("symbol", "ts").count().where("count > 1").isEmpty()
        assert rows_of(stored) == rows_of(dedupe_bars(seen))

    before = rows_of(upsert.read_bars(spark, target))
    monkeypatch.setattr(upsert.switches, "add", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped before the switch")))
    with pytest.raises(RuntimeError):
        upsert.upsert_bars(batch(50), target)
    assert rows_of(upsert.read_bars(spark, target)) == before


def test_untouched_buckets_are_not_rewritten(spark, tmp_path):
    target, day = str(tmp_path / "bars"), dt.datetime(2024, 1, 1)
    rows = [(f"S{i}", day, *[1.0] * 5, 1, day) for i in range(40)]
    upsert.upsert_bars(spark.createDataFrame(rows, SCHEMA), target, buckets=8)
    upsert.upsert_bars(spark.createDataFrame(rows[:1], SCHEMA), target, buckets=99)
    log = spark.read.parquet(f"{target}/log")
    assert log.where("load = 2").count() == 1 and log.where(F.col("buckets") != 8).isEmpty()
    assert upsert.read_bars(spark, target).count() == 40
