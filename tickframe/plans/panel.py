"""Multi-symbol jobs: resolving a request list, reporting failures, history
for a list of symbols, wide panels and calendar realignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import bars as bar_ops
from tickframe.operators import panel
from tickframe.plans.history import history_rows
from tickframe.plans.series import current_bars
from tickframe.sources import search, tables


def resolve_symbols(spark: SparkSession, base_dir: str, text) -> DataFrame:
    responses = tables.vendor_responses(spark, base_dir)
    return panel.resolve_symbols(panel.request_tokens(spark, text), search.isin_directory(responses))


def fetch_error_report(spark: SparkSession, base_dir: str, requested, endpoint: str = "chart") -> DataFrame:
    """``requested`` is a list of symbols or a DataFrame with a ``symbol`` column."""
    if not isinstance(requested, DataFrame):
        requested = spark.createDataFrame([(s,) for s in requested], "symbol string")
    return panel.fetch_error_report(requested, tables.vendor_responses(spark, base_dir), endpoint)


def multi_symbol_history(spark: SparkSession, base_dir: str, text, start=None, end=None) -> DataFrame:
    symbols = resolve_symbols(spark, base_dir, text).select("symbol")
    rows = history_rows(spark, base_dir, start, end)
    # The request list can be long, so the planner picks the join by its
    # measured size (a broadcast semi-join when it is small).
    return rows.join(symbols, "symbol", "left_semi").select(
        "symbol", "ts", "session_date", "close", "adj_close", "volume"
    )


def panel_wide(spark: SparkSession, base_dir: str, symbols=None, fields=("close", "volume")) -> DataFrame:
    dated = bar_ops.local_session_dates(current_bars(spark, base_dir), tables.instruments(spark, base_dir))
    return panel.panel_wide(dated, symbols, fields)


def realign_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    dated = bar_ops.local_session_dates(current_bars(spark, base_dir), tables.instruments(spark, base_dir))
    return panel.realign_calendar(dated)
