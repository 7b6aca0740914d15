"""Prices on both sides of dated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div


def earnings_reaction(announcements: DataFrame, bars: DataFrame) -> DataFrame:
    """How each symbol's close moved across its earnings announcements.

    ``bars (symbol, ts, close)`` are stamped with their session's open.  The bar before
    an announcement is the last one not later than it, the bar after is the next one.
    Announcements without either bar stay, with NULL in its place.

    Bars and announcements are ordered together once: the announcements after a bar
    are gathered beside it (a page lists a hundred at most), and its successor is then
    one row on.
    """
    marked = bars.select("symbol", "ts", "close", F.lit(None).cast("double").alias("surprise"), F.lit(1).alias("is_bar")).unionByName(
        announcements.select("symbol", F.col("earnings_date").alias("ts"), F.lit(None).cast("double").alias("close"), "surprise", F.lit(0).alias("is_bar")))
    w = Window.partitionBy("symbol")
    numbered = marked.withColumn("bar", F.sum("is_bar").over(w.orderBy("ts", F.col("is_bar").desc()).rowsBetween(Window.unboundedPreceding, 0)))
    beside = numbered.groupBy("symbol", "bar").agg(
        F.max("close").alias("close_before"),
        F.collect_list(F.when(F.col("is_bar") == 0, F.struct(F.col("ts").alias("earnings_date"), "surprise"))).alias("events"),
    )
    beside = beside.withColumn("close_after", F.lead("close_before").over(w.orderBy("bar")))
    rows = beside.select("symbol", "close_before", "close_after", F.inline("events"))
    return rows.select(
        "symbol", "earnings_date", "surprise", "close_before", "close_after",
        (safe_div(F.col("close_after"), F.col("close_before")) - 1).alias("reaction"))
