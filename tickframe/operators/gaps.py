"""Trading days that are missing from symbols' daily histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_days(days: DataFrame) -> DataFrame:
    """``venue, day, number``: the days on which more than half of a venue's active symbols have a bar.

    ``days (venue, symbol, day)`` are distinct.  A symbol is active from its first to its
    last day.  Symbols are counted per day before a venue's calendar is put in order, so
    only one row a day meets in one task.
    """
    spans = days.groupBy("venue", "symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    zero = F.lit(0)
    events = days.select("venue", "day", F.lit(1).alias("bars"), zero.alias("starts"), zero.alias("ends")).unionAll(
        spans.select("venue", F.col("first"), zero, F.lit(1), zero)).unionAll(spans.select("venue", F.col("last"), zero, zero, F.lit(1)))
    daily = events.groupBy("venue", "day").agg(*[F.sum(c).alias(c) for c in ("bars", "starts", "ends")])
    by_day = Window.partitionBy("venue").orderBy("day")
    active = F.sum("starts").over(by_day) - (F.sum("ends").over(by_day) - F.col("ends"))
    open_days = daily.withColumn("active", active).where(2 * F.col("bars") > F.col("active"))
    return open_days.select("venue", "day", F.row_number().over(by_day).alias("number"))


def history_gaps(days: DataFrame) -> DataFrame:
    """Every longest run of a venue's trading days without a bar of a symbol, after the symbol's first day.

    ``days (venue, symbol, day)`` are the distinct days on which symbols have a bar.
    ``ended`` marks gaps after which the symbol has no bar at all.
    """
    calendar = trading_days(days)
    spans = days.groupBy("venue", "symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # A symbol's first day may not be a trading day: the gap then begins with the next one.
    opened = calendar.groupBy("venue").agg(F.max("number").alias("days"), F.sort_array(F.collect_list("day")).alias("calendar"))
    begun = spans.join(opened, "venue").select("venue", "symbol", "last", F.size(F.filter("calendar", lambda d: d <= F.col("first"))).alias("number"), "days")
    present = days.join(calendar, ["venue", "day"]).select("venue", "symbol", "number")
    marks = present.unionByName(begun.select("venue", "symbol", "number")).unionByName(begun.select("venue", "symbol", (F.col("days") + 1).alias("number")))
    before = F.lag("number").over(Window.partitionBy("venue", "symbol").orderBy("number"))
    runs = marks.withColumn("from", before + 1).withColumn("to", F.col("number") - 1).where(F.col("from") <= F.col("to"))
    first = calendar.select("venue", F.col("number").alias("from"), F.col("day").alias("first_day"))
    last = calendar.select("venue", F.col("number").alias("to"), F.col("day").alias("last_day"))
    rows = runs.join(first, ["venue", "from"]).join(last, ["venue", "to"]).join(spans.select("venue", "symbol", "last"), ["venue", "symbol"])
    return rows.select("symbol", "first_day", "last_day", (F.col("to") - F.col("from") + 1).cast("bigint").alias("missing_days"), (F.col("last") < F.col("last_day")).alias("ended"))
