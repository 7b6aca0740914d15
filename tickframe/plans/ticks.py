"""Trade-print jobs: bars, regular-session prints, daily VWAP and previous close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import ticks as tick_ops
from tickframe.sources import tables


def tick_bars(spark: SparkSession, base_dir: str, width_seconds: int = 300) -> DataFrame:
    prints = tick_ops.priced_prints(tables.trade_ticks(spark, base_dir))
    return tick_ops.tick_bars(prints, width_seconds)


def regular_hours_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return tick_ops.regular_hours(
        tick_ops.unique_prints(tables.trade_ticks(spark, base_dir)),
        tables.trading_sessions(spark, base_dir),
        tables.instruments(spark, base_dir),
    )


def tick_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    prints = tick_ops.priced_prints(tables.trade_ticks(spark, base_dir))
    return tick_ops.daily_vwap(prints, tables.instruments(spark, base_dir))


def previous_close_intraday(spark: SparkSession, base_dir: str) -> DataFrame:
    prints = tick_ops.priced_prints(tables.trade_ticks(spark, base_dir))
    return tick_ops.previous_close(prints, tables.instruments(spark, base_dir))
