"""Per-symbol quote statistics as of a date: one ``groupBy(symbol)`` each.

The history rows are already partitioned by symbol, so the ranking windows and
the aggregates below add no shuffle.  Every statistic covers the trailing year
``(as_of - 1 year, as_of]`` of session dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _date(d) -> dt.date:
    if d is None:
        return DEFAULT_AS_OF
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def trailing_year(history: DataFrame, as_of=None) -> DataFrame:
    as_of = F.lit(_date(as_of))
    return history.filter((F.col("session_date") > F.add_months(as_of, -12)) & (F.col("session_date") <= as_of))


def _ranked(history: DataFrame, as_of) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return trailing_year(history, as_of).withColumn("_r", F.row_number().over(w))


def quote_snapshot(history: DataFrame, instruments: DataFrame, as_of=None) -> DataFrame:
    """Latest bar's prices and volume and the previous close; the last price
    falls back to the instrument's market price when the last close is NULL."""
    r = F.col("_r")
    latest = _ranked(history, as_of).groupBy("symbol").agg(
        F.max(F.when(r == 1, F.col("close"))).alias("_last_close"),
        F.max(F.when(r == 2, F.col("close"))).alias("previous_close"),
        F.max(F.when(r == 1, F.col("open"))).alias("open"),
        F.max(F.when(r == 1, F.col("high"))).alias("day_high"),
        F.max(F.when(r == 1, F.col("low"))).alias("day_low"),
        F.max(F.when(r == 1, F.col("volume"))).alias("last_volume"),
    )
    prices = instruments.select("symbol", "regular_market_price")
    return latest.join(prices, "symbol", "left").select(
        "symbol",
        F.coalesce(F.col("_last_close"), F.col("regular_market_price")).alias("last_price"),
        "previous_close",
        "open",
        "day_high",
        "day_low",
        "last_volume",
    )


def trailing_averages(history: DataFrame, as_of=None) -> DataFrame:
    """Mean close of the last 50 and 200 bars, mean volume of the last 10 bars
    and of the last three months (from the last session date)."""
    r = F.col("_r")
    ranked = _ranked(history, as_of).withColumn(
        "_last_date", F.max("session_date").over(Window.partitionBy("symbol"))
    )
    three_months = F.col("session_date") >= F.date_add(F.add_months(F.col("_last_date"), -3), 1)
    return ranked.groupBy("symbol").agg(
        F.avg(F.when(r <= 50, F.col("close"))).alias("fifty_day_average"),
        F.avg(F.when(r <= 200, F.col("close"))).alias("two_hundred_day_average"),
        F.avg(F.when(r <= 10, F.col("volume"))).alias("ten_day_average_volume"),
        F.avg(F.when(three_months, F.col("volume"))).alias("three_month_average_volume"),
    )


def year_range(history: DataFrame, as_of=None) -> DataFrame:
    """Highest high, lowest low and the close-to-close change of the trailing year."""
    has_close = F.col("close").isNotNull()
    ordered_ts = F.when(has_close, F.col("ts"))
    agg = trailing_year(history, as_of).groupBy("symbol").agg(
        F.max("high").alias("year_high"),
        F.min("low").alias("year_low"),
        F.count("close").alias("_n"),
        F.max_by("close", ordered_ts).alias("_last"),
        F.min_by("close", ordered_ts).alias("_first"),
    )
    change = F.when(F.col("_n") >= 2, safe_div(F.col("_last") - F.col("_first"), F.col("_first")))
    return agg.select("symbol", "year_high", "year_low", change.alias("year_change"))


def latest_shares(share_counts: DataFrame, as_of=None, days: int = 548) -> DataFrame:
    """Latest non-NULL share count with ``as_of - days <= ts <= as_of``; ties go
    to the latest fetch, then the larger count."""
    if as_of is None:
        as_of = dt.datetime(2024, 12, 31)
    elif isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    lo = as_of - dt.timedelta(days=days)
    best = (
        share_counts.filter(F.col("shares").isNotNull() & (F.col("ts") >= F.lit(lo)) & (F.col("ts") <= F.lit(as_of)))
        .groupBy("symbol")
        .agg(F.max(F.struct("ts", "fetched_at", "shares")).alias("_b"))
    )
    return best.select("symbol", F.col("_b.ts").alias("ts"), F.col("_b.shares").alias("shares"))


def market_cap(snapshot: DataFrame, shares: DataFrame) -> DataFrame:
    """Latest shares times last price for every snapshot symbol."""
    joined = snapshot.select("symbol", "last_price").join(shares.select("symbol", "shares"), "symbol", "left")
    return joined.select(
        "symbol", "shares", "last_price", (F.col("shares").cast("double") * F.col("last_price")).alias("market_cap")
    )


def dividend_yield(history: DataFrame, snapshot: DataFrame, as_of=None) -> DataFrame:
    ttm = trailing_year(history, as_of).groupBy("symbol").agg(F.sum("dividends").alias("ttm_dividends"))
    joined = snapshot.select("symbol", "last_price").join(ttm, "symbol", "left")
    return joined.select(
        "symbol",
        F.coalesce(F.col("ttm_dividends"), F.lit(0.0)).alias("ttm_dividends"),
        "last_price",
        safe_div(F.coalesce(F.col("ttm_dividends"), F.lit(0.0)), F.col("last_price")).alias("dividend_yield"),
    )


def relative_strength_top(ranges: DataFrame, instruments: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` symbols per exchange by trailing-year change (ties: smaller symbol).

    The rank filter becomes a WindowGroupLimit, so each task keeps only its
    own top ``k`` per exchange before the exchange-keyed shuffle.
    """
    joined = ranges.filter(F.col("year_change").isNotNull()).join(
        instruments.select("symbol", "exchange"), "symbol", "left"
    )
    w = Window.partitionBy("exchange").orderBy(F.col("year_change").desc(), F.col("symbol").asc())
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("exchange", F.col("rank").cast("int").alias("rank"), "symbol", "year_change")
    )


def market_breadth(history: DataFrame, lookback: int = 252) -> DataFrame:
    """Per session date: advancing, declining and unchanged symbols, and bars
    making a new high (low) above (below) every one of the previous ``lookback`` bars."""
    w = Window.partitionBy("symbol").orderBy("ts")

    def present(c: str) -> F.Column:
        # Non-NULL values among the previous ``lookback`` bars, as a difference
        # of running counts (frames from the first row grow incrementally).
        upto = F.count(c).over(w.rowsBetween(Window.unboundedPreceding, -1))
        before = F.count(c).over(w.rowsBetween(Window.unboundedPreceding, -(lookback + 1)))
        return upto - F.coalesce(before, F.lit(0))

    # Extremes of the previous ``lookback`` bars from doubling windows: the
    # extreme of 2k rows is that of k rows and of the k rows before them, so
    # each row costs O(log lookback) lags instead of a frame re-scanned per row.
    # Two windows of p rows (p the largest power of two <= lookback), ending 1
    # and lookback - p + 1 rows back, cover exactly the previous lookback rows.
    staged = history.withColumns({"_mx": F.col("high"), "_mn": F.col("low")})
    p = 1
    while p * 2 <= lookback:
        staged = staged.withColumns(
            {
                "_mx": F.greatest(F.col("_mx"), F.lag("_mx", p).over(w)),
                "_mn": F.least(F.col("_mn"), F.lag("_mn", p).over(w)),
            }
        )
        p *= 2
    far = lookback - p + 1
    prior_max = F.greatest(F.lag("_mx", 1).over(w), F.lag("_mx", far).over(w))
    prior_min = F.least(F.lag("_mn", 1).over(w), F.lag("_mn", far).over(w))
    flagged = staged.withColumns(
        {
            "_hi": (present("high") == lookback) & (F.col("high") > prior_max),
            "_lo": (present("low") == lookback) & (F.col("low") < prior_min),
        }
    )
    ret = F.col("returns")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return flagged.groupBy("session_date").agg(
        n(ret > 0).alias("advancers"),
        n(ret < 0).alias("decliners"),
        n(ret == 0).alias("unchanged"),
        n(F.col("_hi")).alias("new_highs"),
        n(F.col("_lo")).alias("new_lows"),
    )


def return_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 1/25/50/75/99th percentiles of returns per symbol, with the
    exact count.  ``percentile_approx`` keeps a bounded sketch per group."""
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = history.filter(F.col("returns").isNotNull()).groupBy("symbol").agg(
        F.count("returns").alias("n"), F.percentile_approx("returns", qs, accuracy).alias("_q")
    )
    return agg.select(
        "symbol", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("q01", "q25", "q50", "q75", "q99"))]
    )
