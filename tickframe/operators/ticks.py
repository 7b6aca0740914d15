"""Trade prints: deduplication, fixed-width bars, regular-session filtering,
daily VWAP and the previous day's close.

Prints are heavily skewed (one symbol can carry a large share of all rows), so
nothing here groups whole symbols into one task before reducing them: resends
are removed with a shuffle on ``trade_id`` (uniform), and every roll-up is a
partial aggregate per task before its shuffle on (symbol, bar or day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import DEFAULT_TZ, local_date, nan_to_null, safe_div

TICK_COLS = ("trade_id", "symbol", "ts", "price", "size", "venue", "conditions", "received_at")


def unique_prints(ticks: DataFrame) -> DataFrame:
    """One row per ``trade_id`` (resends are identical copies)."""
    return ticks.withColumn("price", nan_to_null("price")).dropDuplicates(["trade_id"])


def priced_prints(ticks: DataFrame) -> DataFrame:
    return unique_prints(ticks).filter(F.col("price") > 0)


def bar_start(ts: F.Column, width_seconds: int) -> F.Column:
    """Start of the UTC-aligned interval of ``width_seconds`` holding ``ts``."""
    secs = F.unix_micros(ts) / 1_000_000
    return F.timestamp_seconds(F.floor(secs / width_seconds) * width_seconds)


def tick_bars(prints: DataFrame, width_seconds: int = 300) -> DataFrame:
    """OHLCV bars of fixed width; open/close are the first/last print by
    ``(ts, trade_id)``; NULL sizes count as 0; only intervals with prints."""
    order = F.struct("ts", "trade_id")
    return (
        prints.withColumn("bar_ts", bar_start(F.col("ts"), width_seconds))
        .groupBy("symbol", "bar_ts")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def with_session_date(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    zones = instruments.select("symbol", F.col("timezone").alias("_tz"))
    return (
        prints.join(zones, "symbol", "left")
        .withColumn("session_date", local_date("ts", F.coalesce(F.col("_tz"), F.lit(DEFAULT_TZ))))
        .drop("_tz")
    )


def regular_hours(prints: DataFrame, sessions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Prints inside their day's regular session; days without a session row
    are kept whole.  The session table holds one row per (symbol, day)."""
    days = sessions.select("symbol", "session_date", "regular_start", "regular_end").dropDuplicates(
        ["symbol", "session_date"]
    )
    dated = with_session_date(prints, instruments)
    joined = dated.join(days, ["symbol", "session_date"], "left")
    keep = F.col("regular_start").isNull() | (
        (F.col("ts") >= F.col("regular_start")) & (F.col("ts") < F.col("regular_end"))
    )
    return joined.filter(keep).select(*TICK_COLS)


def daily_vwap(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    sized = with_session_date(prints.filter(F.col("size").isNotNull()), instruments)
    value = F.col("price") * F.col("size")
    agg = sized.groupBy("symbol", "session_date").agg(
        F.sum(value).alias("value"), F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades")
    )
    return agg.select(
        "symbol", "session_date", safe_div(F.col("value"), F.col("volume").cast("double")).alias("vwap"),
        "value", "volume", "trades",
    )


def previous_close(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    """Close of the second-latest day with prints (day close = latest print,
    ties to the greater trade_id); symbols with one day have no row."""
    days = (
        with_session_date(prints, instruments)
        .groupBy("symbol", "session_date")
        .agg(F.max_by("price", F.struct("ts", "trade_id")).alias("day_close"))
    )
    w = Window.partitionBy("symbol").orderBy(F.col("session_date").desc())
    return (
        days.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 2)
        .select("symbol", "session_date", F.col("day_close").alias("previous_close"))
    )
