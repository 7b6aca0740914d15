"""Indicator jobs over the current daily bars of every symbol.

Each job reads ``daily_bars`` from a folder, keeps the current version of every
bar (latest fetch per symbol and timestamp, NaN as NULL) and appends one
indicator family.  The current bar per (symbol, ts) is an aggregate combined in
each task before its shuffle; the deduplicated bars then take one exchange on
``symbol``, which all windows and the recurrence scan reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.bars import by_symbol, dedupe_bars
from tickframe.operators.indicators import frames, recurrences
from tickframe.operators.indicators.registry import FAMILIES, with_indicators
from tickframe.session import table_path
from tickframe.sources import tables

#: The panel's default request: every family at its defaults (so each column
#: equals the family's own job), plus common alternative settings.
DEFAULT_PANEL = [(name, None) for name in FAMILIES] + [
    ("bollinger_bands", {"n": 50, "k": 2.0}),
    ("rsi", {"n": 14}),
    ("true_range_atr", {"n": 14}),
    ("directional_movement", {"n": 14, "adx_n": 14}),
    ("moving_averages", {"n": 50}),
    ("ema_family", {"ema_n": 12, "n": 26}),
]

#: Bars of one task, about.
TASK_BARS = 100_000


def current_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current daily bars: one row per (symbol, ts), NaN turned to NULL."""
    bars = tables.daily_bars(spark, base_dir).select(
        "symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"
    )
    return dedupe_bars(bars, keep="last")


def bar_tasks(spark: SparkSession, base_dir: str) -> int:
    """Tasks for the per-symbol windows over the daily bars, so that a task's share stays the same as they grow."""
    return max(spark.sparkContext.defaultParallelism, -(-tables.daily_bars(spark, base_dir).count() // TASK_BARS))


def _out(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("symbol", "ts", *cols)


def price_transforms(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(
        frames.price_transforms(current_bars(spark, base_dir)),
        "avg_price", "median_price", "typical_price", "weighted_close", "wc_price", "bop", "market_facilitation",
    )


def momentum_roc(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.momentum(current_bars(spark, base_dir)), "mom", "roc", "rocr")


def rolling_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(
        frames.rolling_statistics(current_bars(spark, base_dir)),
        "sum", "min", "max", "var", "stddev", "stderr", "md",
    )


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(
        frames.moving_averages(current_bars(spark, base_dir)),
        "moving_avg", "avg_volume", "sma", "wma", "trima", "hma", "vwma",
    )


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.bollinger_bands(current_bars(spark, base_dir)), "lower", "middle", "upper")


def volume_accumulation(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.volume_accumulation(current_bars(spark, base_dir)), "ad", "obv", "wad", "nvi", "pvi")


def oscillators_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.oscillators(current_bars(spark, base_dir)), "ao", "dpo", "qstick", "cmo", "cci", "willr")


def money_flow_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.money_flow_index(current_bars(spark, base_dir)), "mfi")


def aroon(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.aroon(current_bars(spark, base_dir)), "aroon_down", "aroon_up", "aroon_osc")


def ultimate_oscillator(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.ultimate_oscillator(current_bars(spark, base_dir)), "ultosc")


def volatility_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.volatility_measures(current_bars(spark, base_dir)), "vhf", "volatility", "vosc")


def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.linear_regression(current_bars(spark, base_dir)), "slope", "linreg", "intercept", "tsf", "fosc")


def golden_cross_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(frames.golden_cross(current_bars(spark, base_dir)), "direction", "fast", "slow")


def ema_family(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(
        recurrences.ema_family(current_bars(spark, base_dir)), "ema", "dema", "tema", "trix", "zlema", "wilders"
    )


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.macd(current_bars(spark, base_dir)), "macd", "macd_signal", "macd_histogram", "apo", "ppo")


def true_range_atr(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.true_range_atr(current_bars(spark, base_dir)), "tr", "atr", "natr")


def rsi(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.rsi(current_bars(spark, base_dir)), "rsi", "stochrsi")


def directional_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(
        recurrences.directional_movement(current_bars(spark, base_dir)),
        "dm_plus", "dm_minus", "di_plus", "di_minus", "dx", "adx", "adxr",
    )


def volume_oscillators(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.volume_oscillators(current_bars(spark, base_dir)), "adosc", "emv", "kvo")


def range_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.range_volatility(current_bars(spark, base_dir)), "cvi", "mass")


def adaptive_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.adaptive_averages(current_bars(spark, base_dir)), "kama", "vidya")


def fisher_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.fisher_transform(current_bars(spark, base_dir)), "fisher", "fisher_signal")


def parabolic_sar(spark: SparkSession, base_dir: str) -> DataFrame:
    return _out(recurrences.parabolic_sar(current_bars(spark, base_dir)), "psar")


def indicator_panel(spark: SparkSession, base_dir: str, requests=None) -> DataFrame:
    """Compute a chosen set of indicators (default :data:`DEFAULT_PANEL`) for
    every bar in one pass, write them as one table beside the bars (replacing
    an earlier run over the same input) and return the written table."""
    bars = by_symbol(current_bars(spark, base_dir), bar_tasks(spark, base_dir))
    panel, names = with_indicators(bars, requests if requests is not None else DEFAULT_PANEL)
    path = table_path(spark, "indicator_panel", base_dir, repr(requests))
    panel.select("symbol", "ts", *names).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
