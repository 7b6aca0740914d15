"""Intraday history from landed chart responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import intraday
from tickframe.plans.payloads import written
from tickframe.sources import chart, payloads, tables


def intraday_history(spark: SparkSession, base_dir: str, minutes: int = 30, prepost: bool = False) -> DataFrame:
    """Half-hourly history of every symbol from its quarter-hour chart responses.

    Every response is classified and parsed once; the table of failed ones
    (``intraday_rejects``) and the history are written, replacing any earlier run
    over the same input, and the history is returned.
    """
    responses = written(spark, payloads.classify(tables.intraday_responses(spark, base_dir)).drop("body"), "intraday_parsed", base_dir)
    written(spark, responses.filter("status <> 'ok'").select(*payloads.STATUS_COLS), "intraday_rejects", base_dir)
    bars = chart.chart_bars(responses, with_zone=True).filter(F.col("interval") == "15m")
    rows = intraday.intraday_history(bars, chart.trading_periods(responses), chart.chart_actions(responses), minutes, prepost)
    rows = rows.withColumn("month", F.date_format("ts", "yyyy-MM")).repartitionByRange("month", "symbol")
    return written(spark, rows, "intraday_history", base_dir, "month", str(minutes), str(prepost)).drop("month")
