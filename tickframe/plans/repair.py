"""Price repair jobs over the current daily bars and the history table.

Order of the full chain (:func:`price_repair`): unit switches, then isolated
unit mix-ups, then the latest split, then zero or missing cells refilled from
daily bars rolled up from trade prints or, beyond them, from hourly bars, then a missing dividend adjustment.
After the deduplicating aggregate, the bars take one exchange on ``symbol``;
every step is a per-symbol window on that layout.  Trade prints are reduced to one row per (symbol, day) inside
each task before they are shuffled, so a heavy symbol never lands whole in
one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import backtest
from tickframe.operators import bars as bar_ops
from tickframe.operators import repair
from tickframe.operators import ticks as tick_ops
from tickframe.operators.history import HISTORY_COLS
from tickframe.operators.indicators.frames import volatility_measures
from tickframe.plans.history import history_rows
from tickframe.plans.series import bar_tasks, current_bars
from tickframe.session import table_path
from tickframe.sources import options, tables

BAR_OUT = ("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "repaired")


def fine_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily bar per (symbol, local session date) rolled up from the
    deduplicated, positively priced trade prints."""
    prints = tick_ops.priced_prints(tables.trade_ticks(spark, base_dir))
    dated = tick_ops.with_session_date(prints, tables.instruments(spark, base_dir))
    return repair.daily_from_prints(dated)


def hourly_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """One daily bar per (symbol, local session date) rolled up from the current
    hourly bars."""
    hours = tables.hourly_bars(spark, base_dir).select("symbol", "ts", "open", "high", "low", "close", "volume", "fetched_at")
    dated = bar_ops.local_session_dates(bar_ops.dedupe_bars(hours), tables.instruments(spark, base_dir))
    return repair.daily_from_bars(dated)


def fine_sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """What bad daily cells are refilled from, the finest first."""
    return fine_daily_bars(spark, base_dir), hourly_daily_bars(spark, base_dir)


def _dated_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.local_session_dates(current_bars(spark, base_dir), tables.instruments(spark, base_dir)).drop(
        "tz", "fetched_at"
    )


def unit_switch_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current bar in the unit of its symbol's newest bar."""
    return repair.unit_switch(current_bars(spark, base_dir)).select(*BAR_OUT)


def unit_mixup_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current bar with isolated 100x cells fixed."""
    return repair.unit_mixups(current_bars(spark, base_dir)).select(*BAR_OUT)


def bad_split_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows with each symbol's latest split adjustment made consistent."""
    return repair.bad_split(history_rows(spark, base_dir)).select(*BAR_OUT)


def missing_dividend_adjust_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows with a left-out dividend adjustment applied to adj_close."""
    return repair.missing_dividend_adjust(history_rows(spark, base_dir)).select(
        "symbol", "ts", "close", "adj_close", "repaired"
    )


def zero_price_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars with zero or missing prices and volumes refilled from
    trade prints or hourly bars of the same day where they exist."""
    flagged = repair.zero_flags(_dated_bars(spark, base_dir))
    fixed = repair.reconstruct_intervals(flagged, *fine_sources(spark, base_dir), tasks=bar_tasks(spark, base_dir))
    return fixed.select("symbol", "ts", "session_date", *BAR_OUT[2:])


def interval_reconstruction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars whose zero, missing or 100x-off cells are refilled from
    trade prints or hourly bars rolled up to the day and calibrated to the daily bars."""
    dated = _dated_bars(spark, base_dir)
    zero = repair.zero_flags(dated)
    both = repair.mixup_flags(zero.withColumnsRenamed({f"_bad_{c}": f"_zero_{c}" for c in repair.PRICE_COLS}))
    merged = both.withColumns(
        {f"_bad_{c}": both[f"_bad_{c}"] | both[f"_zero_{c}"] for c in repair.PRICE_COLS}
    ).drop(*[f"_zero_{c}" for c in repair.PRICE_COLS])
    fixed = repair.reconstruct_intervals(merged, *fine_sources(spark, base_dir), tasks=bar_tasks(spark, base_dir))
    return fixed.select("symbol", "ts", "session_date", *BAR_OUT[2:])


def repair_history(history: DataFrame, *fine: DataFrame, tasks: int | None = None) -> DataFrame:
    """The whole chain over history rows: units, splits, zeroes, dividends."""
    switched = repair.unit_switch(history)
    mixed = repair.unit_mixups(switched)
    split = repair.bad_split(mixed)
    refilled = repair.reconstruct_intervals(repair.zero_flags(split), *fine, tasks=tasks)
    return repair.missing_dividend_adjust(refilled)


def price_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned history with every repair applied, returns recomputed from
    the repaired closes, and a ``repaired`` flag."""
    fixed = repair_history(history_rows(spark, base_dir).drop("returns"), *fine_sources(spark, base_dir), tasks=bar_tasks(spark, base_dir))
    return bar_ops.with_returns(fixed).select(*HISTORY_COLS, "repaired")


def signal_backtest(spark: SparkSession, base_dir: str, fast: int = 50, slow: int = 200) -> DataFrame:
    """Holding each symbol only while its fast mean price is above its slow one,
    against buying and holding it, on repaired prices."""
    prices = price_repair(spark, base_dir).filter("adj_close > 0").select("symbol", "ts", F.col("adj_close").alias("price"))
    return backtest.signal_backtest(prices, fast, slow)


def optioned_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every symbol with option contracts, written once: the planner then knows how small the list is."""
    path = table_path(spark, "optioned_symbols", base_dir, uuid.uuid4().hex)
    tables.option_contracts(spark, base_dir).select("symbol").distinct().write.parquet(path)
    return spark.read.parquet(path)


def volatility_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Implied against realised volatility for every symbol's option expiries, on repaired prices.

    Repairs look at one symbol at a time, so only bars of symbols with options are
    needed.  As a filter on ``symbol`` the condition reaches the table scans; a
    join would stay behind the repairs.
    """
    repaired = price_repair(spark, base_dir).where(F.col("symbol").isin(optioned_symbols(spark, base_dir)))
    prices = volatility_measures(repaired).select("symbol", "ts", "close", "volatility")
    return options.volatility_premium(tables.option_contracts(spark, base_dir), prices)
