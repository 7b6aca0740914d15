"""Stream jobs stopped and resumed from their checkpoint end with the same
tables as one batch run over all prints: nothing lost, nothing counted twice,
resends dropped across micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_frames_match, normalise
from tickframe.operators import ticks as tick_ops
from tickframe.sources import tables
from tickframe.streaming import trades


def _land(ticks, folder: str, slot_values) -> None:
    for value in slot_values:
        ticks.filter(F.col("_slot") == F.lit(value)).drop("_slot").coalesce(1).write.mode("append").parquet(folder)


def test_minute_bars_resume_without_loss_or_double_counting(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, checkpoint = (os.path.join(root, p) for p in ("landing", "sink", "checkpoint"))
    ticks = tables.trade_ticks(spark, sf_mid).withColumn("_slot", F.to_date("received_at"))
    days = sorted(r[0] for r in ticks.select("_slot").distinct().collect())
    half = len(days) // 2
    _land(ticks, landing, days[:half])
    trades.minute_bars_stream(spark, landing, sink, checkpoint)
    _land(ticks, landing, days[half:])
    # Resend one landed file's prints again: the stream must not count them twice.
    _land(ticks, landing, days[:1])
    trades.minute_bars_stream(spark, landing, sink, checkpoint)
    got = normalise(trades.read_minute_bars(spark, sink).toPandas())
    want = normalise(tick_ops.tick_bars(tick_ops.priced_prints(tables.trade_ticks(spark, sf_mid)), 60).toPandas())
    assert_frames_match(got, want[got.columns.tolist()], ("symbol", "bar_ts"))


def test_last_trade_resumes_from_checkpoint(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, checkpoint = (os.path.join(root, p) for p in ("landing", "sink", "checkpoint"))
    ticks = tables.trade_ticks(spark, sf_mid).withColumn("_slot", F.to_date("received_at"))
    days = sorted(r[0] for r in ticks.select("_slot").distinct().collect())
    _land(ticks, landing, days[:2])
    trades.last_trade_stream(spark, landing, sink, checkpoint)
    _land(ticks, landing, days[2:])
    trades.last_trade_stream(spark, landing, sink, checkpoint)
    got = normalise(trades.read_last_trade(spark, sink).toPandas())
    prints = tick_ops.priced_prints(tables.trade_ticks(spark, sf_mid))
    last = prints.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "price"), F.struct("ts", "trade_id")).alias("l")
    ).select("symbol", F.col("l.ts").alias("last_ts"), F.col("l.price").alias("last_price"))
    day = prints.join(last, "symbol").filter(F.to_date("ts") == F.to_date("last_ts"))
    want = day.groupBy("symbol", "last_ts", "last_price").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("day_volume")
    )
    assert_frames_match(got, normalise(want.toPandas())[got.columns.tolist()], ("symbol",))


@pytest.mark.parametrize("job", [trades.last_trade_stream, trades.minute_bars_stream])
def test_state_has_a_part_per_core(spark, sf_small, job):
    """However many shuffle partitions there are, as each part costs time in each micro-batch."""
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing, sink, checkpoint = (os.path.join(root, p) for p in ("landing", "sink", "checkpoint"))
    tables.trade_ticks(spark, sf_small).coalesce(1).write.parquet(landing)
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 3))
    try:
        job(spark, landing, sink, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(os.path.join(checkpoint, "state", "0")) if name.isdigit()]
    assert len(parts) == cores
