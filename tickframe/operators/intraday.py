"""Intraday price history from chart responses.

Quarter-hour bars come from many responses, each with the zone and the sessions of
its exchange.  They are cut to regular hours, rolled up to longer intervals on the
clock, and carry the corporate actions that fell before their end.  A symbol's bars
are combined in each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import local_date, zone_or_default
from tickframe.operators.actions import ACTION_COLS, fold_events
from tickframe.operators.ticks import bar_start

INTRADAY_COLS = ("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", *ACTION_COLS)


def regular_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """Bars that start within their day's regular session; days without a session stay
    whole.  A bar's day is its local date in its own ``timezone``."""
    dated = bars.withColumn("session_date", local_date("ts", zone_or_default("timezone")))
    days = sessions.select("symbol", "session_date", "regular_start", "regular_end")
    inside = (F.col("ts") >= F.col("regular_start")) & (F.col("ts") < F.col("regular_end"))
    joined = dated.join(days, ["symbol", "session_date"], "left").filter(F.col("regular_start").isNull() | inside)
    return joined.select(bars.columns)


def roll_up(bars: DataFrame, seconds: int) -> DataFrame:
    """One bar per symbol and interval of the clock that has bars: the first open, the
    last close and adj_close (even if NULL), the extremes and the summed volume."""
    return bars.groupBy("symbol", bar_start(F.col("ts"), seconds).alias("start")).agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.max_by("adj_close", "ts").alias("adj_close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
    ).withColumnRenamed("start", "ts")


def intraday_history(bars: DataFrame, sessions: DataFrame, actions: DataFrame, minutes: int = 30, prepost: bool = False) -> DataFrame:
    """Bars of ``minutes`` with their actions.

    ``bars`` have a ``timezone``; ``sessions`` and ``actions`` are typed as the chart
    parsers give them.  Bars outside regular hours are left out unless ``prepost``.  An
    action belongs to the symbol's first bar that ends after it; without one it is dropped.
    """
    if minutes <= 0 or 60 % minutes:
        raise ValueError("minutes must divide an hour")
    kept = bars if prepost else regular_bars(bars, sessions)
    rolled = roll_up(kept, 60 * minutes).withColumn("_end", F.timestamp_seconds(F.unix_seconds("ts") + 60 * minutes))
    events = actions.select("symbol", F.col("ts").alias("_end"), "kind", "value")
    # A bar that ends at the very moment of an action comes before it.
    return fold_events(rolled, events, "_end", F.col("_is_bar").desc()).select(*INTRADAY_COLS)
