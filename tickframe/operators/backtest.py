"""Backtests of trading rules over daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.indicators.frames import cumulative, lag, series_window, with_long_means

#: Means that differ by less than this share are equal but for rounding.
ROUNDING = 1e-12


def signal_backtest(prices: DataFrame, fast: int = 50, slow: int = 200) -> DataFrame:
    """Hold each symbol only after rows on which its fast mean price exceeds its slow one.

    ``prices (symbol, ts, price)`` are positive.  The rows after the ``slow``-th are
    traded; symbols without any are left out.  Returned per symbol: the traded
    ``bars``, the ``trades`` (times the rule starts to hold), the product of price
    changes over held rows and over all traded rows, both minus 1, and the largest
    fraction by which the first of these products fell below its highest value so far.
    All windows share one exchange and one sort.
    """
    p = F.col("price")
    rows = prices.select("symbol", "ts", "price", F.row_number().over(series_window()).alias("row"), (p / lag(p)).alias("change"))
    rows = with_long_means(rows, "price", {"fast": fast, "slow": slow})
    above = F.coalesce(F.col("fast") - F.col("slow") > ROUNDING * F.col("slow"), F.lit(False))
    rows = rows.withColumn("above", above).withColumn("held", F.coalesce(lag(F.col("above")), F.lit(False)))
    rows = rows.withColumn("starts", F.col("held") & ~F.coalesce(lag(F.col("held")), F.lit(False))).where(F.col("row") > slow)
    rows = rows.withColumn("worth", F.product(F.when(F.col("held"), F.col("change")).otherwise(1.0)).over(cumulative()))
    rows = rows.withColumn("fall", 1 - F.col("worth") / F.greatest(F.lit(1.0), F.max("worth").over(cumulative())))
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if("starts").alias("trades"),
        (F.max_by("worth", "ts") - 1).alias("strategy_return"),
        (F.product("change") - 1).alias("hold_return"),
        F.max("fall").alias("max_drawdown"),
    )
