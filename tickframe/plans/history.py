"""History jobs: deduplicated, localised and action-enriched daily bars, their
derived views, and the per-symbol quote statistics built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.operators import bars as bar_ops
from tickframe.operators import correlation, gaps
from tickframe.operators import history as hist
from tickframe.operators import snapshot
from tickframe.operators.actions import attach_actions, normalise_actions
from tickframe.operators.events import earnings_reaction as reaction
from tickframe.plans.series import bar_tasks, current_bars
from tickframe.session import table_path
from tickframe.sources import tables
from tickframe.sources.earnings import MAX_ROWS, earnings_dates


def _instruments(spark, base_dir):
    return tables.instruments(spark, base_dir)


def _actions(spark, base_dir):
    return normalise_actions(tables.corporate_actions(spark, base_dir))


def history_rows(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """The cleaned daily history of every symbol (not written)."""
    return hist.price_history(
        current_bars(spark, base_dir), _actions(spark, base_dir), _instruments(spark, base_dir), start, end, bar_tasks(spark, base_dir)
    )


def price_history(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Build the history table, write it (partitioned by month, replacing any
    earlier run over the same input) and return the written table."""
    path = table_path(spark, "history", base_dir, str(start), str(end))
    hist.write_history(history_rows(spark, base_dir, start, end), path)
    return hist.read_history(spark, path)


def bar_dedupe(spark: SparkSession, base_dir: str, keep: str = "last") -> DataFrame:
    bars = tables.daily_bars(spark, base_dir)
    return bar_ops.dedupe_bars(bars, keep=keep).select(
        "symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "fetched_at"
    )


def local_session_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.local_session_dates(current_bars(spark, base_dir), _instruments(spark, base_dir)).select(
        "symbol", "ts", "session_date"
    )


def _attached(spark, base_dir) -> DataFrame:
    inst = _instruments(spark, base_dir)
    dated = bar_ops.local_session_dates(current_bars(spark, base_dir), inst)
    return attach_actions(dated.drop("fetched_at"), _actions(spark, base_dir), inst)


def attach_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _attached(spark, base_dir).select("symbol", "ts", "close", "dividends", "capital_gains", "stock_splits")


def dividend_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.action_rows(_attached(spark, base_dir), "dividends")


def split_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.action_rows(_attached(spark, base_dir), "stock_splits")


def capital_gain_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.action_rows(_attached(spark, base_dir), "capital_gains")


def action_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.action_rows(_attached(spark, base_dir))


def drop_empty_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.drop_empty_bars(_attached(spark, base_dir)).select(*bar_ops.BAR_COLS)


def round_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.round_prices(current_bars(spark, base_dir), _instruments(spark, base_dir)).select(
        *bar_ops.BAR_COLS
    )


def auto_adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.adjust_bars(current_bars(spark, base_dir), "auto").select(
        "symbol", "ts", "open", "high", "low", "close", "volume"
    )


def back_adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.adjust_bars(current_bars(spark, base_dir), "back").select(
        "symbol", "ts", "open", "high", "low", "close", "volume"
    )


def dst_stamp_fix(spark: SparkSession, base_dir: str) -> DataFrame:
    return bar_ops.fix_dst_stamps(current_bars(spark, base_dir), _instruments(spark, base_dir)).select(
        "symbol", "ts", "orig_ts", "close"
    )


def live_bar_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    dated = bar_ops.local_session_dates(current_bars(spark, base_dir), _instruments(spark, base_dir))
    return bar_ops.merge_live_bar(dated).select(*bar_ops.BAR_COLS)


def weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.weekly_bars(history_rows(spark, base_dir))


def monthly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table rolled up to calendar months, actions included."""
    return hist.monthly_bars(history_rows(spark, base_dir))


def quarterly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table rolled up to calendar quarters, actions included."""
    return hist.quarterly_bars(history_rows(spark, base_dir))


def year_rows(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Bars with local dates for statistics of the year up to ``as_of``, without
    actions and returns.  The bounds prune the scan; their margins cover leap
    years and every exchange zone."""
    day = dt.datetime.combine(snapshot._date(as_of), dt.time())
    ts = F.col("ts")
    bars = current_bars(spark, base_dir).filter(
        (ts >= F.lit(day - dt.timedelta(days=368))) & (ts < F.lit(day + dt.timedelta(days=2)))
    )
    dated = bar_ops.local_session_dates(bars, _instruments(spark, base_dir))
    return dated.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("bigint")))


def quote_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return snapshot.quote_snapshot(year_rows(spark, base_dir, as_of), _instruments(spark, base_dir), as_of)


def trailing_averages(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return snapshot.trailing_averages(year_rows(spark, base_dir, as_of), as_of)


def year_range(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return snapshot.year_range(year_rows(spark, base_dir, as_of), as_of)


def latest_shares(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return snapshot.latest_shares(tables.share_counts(spark, base_dir), as_of)


def market_cap(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    snap = quote_snapshot(spark, base_dir, as_of)
    return snapshot.market_cap(snap, latest_shares(spark, base_dir, as_of))


def dividend_yield(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    rows = history_rows(spark, base_dir)
    snap = snapshot.quote_snapshot(rows, _instruments(spark, base_dir), as_of)
    return snapshot.dividend_yield(rows, snap, as_of)


def earnings_reaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every symbol's price moved across its earnings announcements."""
    announcements = earnings_dates(tables.vendor_responses(spark, base_dir), MAX_ROWS)
    return reaction(announcements, current_bars(spark, base_dir).select("symbol", "ts", "close").filter("close > 0"))


def history_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of trading days missing from each symbol's daily history, to be fetched again.

    Trading days are those of the symbol's exchange; symbols without one form a group.
    """
    inst = _instruments(spark, base_dir)
    bars = current_bars(spark, base_dir).filter("close > 0").select("symbol", "ts")
    dated = bar_ops.local_session_dates(bar_ops.fix_dst_stamps(bars, inst), inst).select("symbol", F.col("session_date").alias("day")).distinct()
    venue = F.coalesce(F.concat(F.lit("="), F.col("exchange")), F.lit(""))
    return gaps.history_gaps(dated.join(inst.select("symbol", "exchange"), "symbol", "left").select(venue.alias("venue"), "symbol", "day"))


def relative_strength_top(spark: SparkSession, base_dir: str, as_of=None, k: int = 10) -> DataFrame:
    return snapshot.relative_strength_top(year_range(spark, base_dir, as_of), _instruments(spark, base_dir), k)


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.market_breadth(history_rows(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.return_quantiles(history_rows(spark, base_dir))


def return_correlation(spark: SparkSession, base_dir: str, min_common: int = 60) -> DataFrame:
    """Correlation of daily returns for every pair of symbols with at least
    ``min_common`` common dates.  A symbol's return on a date is that of its
    latest bar of the date (a trailing live bar shares the last date)."""
    rows = history_rows(spark, base_dir)
    latest = Window.partitionBy("symbol", "session_date").orderBy(F.col("ts").desc())
    daily = (
        rows.withColumn("_r", F.row_number().over(latest))
        .filter("_r = 1")
        .select("symbol", "session_date", F.col("returns").alias("x"))
    )
    n_symbols = tables.daily_bars(spark, base_dir).select("symbol").distinct().count()
    return correlation.return_correlation(daily, min_common, n_symbols=n_symbols)


def history(
    spark: SparkSession,
    base_dir: str,
    period: str | None = None,
    interval: str = "1d",
    start=None,
    end=None,
    as_of=None,
    actions: bool = True,
    auto_adjust: bool = False,
    back_adjust: bool = False,
    repair: bool = False,
    keepna: bool = True,
    rounding: bool = False,
    returns: bool = True,
) -> DataFrame:
    """Daily history of every symbol for a period or a date range, with the
    usual options.

    ``period`` (``5d``, ``1mo``, ``1y``, ``ytd``, ``max`` ...) ends at ``as_of``
    (default 2024-12-31) and is used only when ``start`` is not given.
    ``interval`` ``1d`` keeps daily bars; ``1wk``, ``1mo`` and ``3mo`` roll them
    up.  Steps in order: dedupe, local dates, range, actions, repair,
    adjustment (``auto_adjust`` wins over ``back_adjust``), rounding, volume
    fill, empty-bar removal (unless ``keepna``), returns, resampling, then the
    action and return columns are dropped when not wanted.
    """
    as_of_date = snapshot._date(as_of)
    if start is None and period is not None:
        start = hist.period_start(period, as_of_date)
        end = end or as_of_date + dt.timedelta(days=1)
    rows = history_rows(spark, base_dir, start, end)
    if repair:
        from tickframe.plans.repair import fine_sources, repair_history

        rows = bar_ops.with_returns(repair_history(rows.drop("returns"), *fine_sources(spark, base_dir), tasks=bar_tasks(spark, base_dir)))
        rows = rows.drop("repaired")
    if auto_adjust or back_adjust:
        rows = bar_ops.adjust_bars(rows, "auto" if auto_adjust else "back")
    if rounding:
        rows = bar_ops.round_prices(rows, _instruments(spark, base_dir))
    if not keepna:
        rows = bar_ops.drop_empty_bars(rows)
    if interval != "1d":
        if interval not in hist.RESAMPLE_UNITS:
            raise ValueError(f"interval must be 1d or one of {sorted(hist.RESAMPLE_UNITS)}")
        rows = hist.resample_history(rows.drop("returns"), hist.RESAMPLE_UNITS[interval])
        rows = rows.withColumnRenamed("period_start", "session_date")
        if returns:
            rows = bar_ops.with_returns(rows.withColumn("ts", rows["session_date"].cast("timestamp"))).drop("ts")
    if not actions:
        rows = rows.drop(*[c for c in ("dividends", "capital_gains", "stock_splits") if c in rows.columns])
    if not returns and "returns" in rows.columns:
        rows = rows.drop("returns")
    return rows
