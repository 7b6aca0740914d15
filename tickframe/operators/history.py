"""The cleaned daily history table and its weekly roll-up.

``price_history`` chains: current bars -> local session dates -> range filter
-> actions attached -> volume filled -> returns.  The deduplicating aggregate
is combined in each task before its shuffle; the current bars and the actions
then share one exchange on symbol, and every later step is a per-symbol window
or aggregate on that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.actions import ACTION_COLS, attach_actions
from tickframe.operators.bars import local_session_dates, with_returns

HISTORY_COLS = (
    "symbol", "ts", "session_date", "open", "high", "low", "close", "adj_close", "volume",
    "dividends", "capital_gains", "stock_splits", "returns",
)


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def price_history(bars: DataFrame, actions: DataFrame, instruments: DataFrame, start=None, end=None, tasks: int | None = None) -> DataFrame:
    """History rows with ``start <= session_date < end`` (either bound optional).

    ``bars`` are current bars (see :func:`tickframe.operators.bars.dedupe_bars`)
    and ``actions`` normalised actions.  The bounds also prune the Parquet scan:
    a one-day margin on ``ts`` covers every exchange zone.  The symbols are dealt
    to ``tasks`` tasks.
    """
    start, end = _as_date(start), _as_date(end)
    before = None
    if start is not None:
        earlier = bars.select("symbol", "ts").filter(F.col("ts") < F.lit(dt.datetime.combine(start + dt.timedelta(days=1), dt.time())))
        earlier = local_session_dates(earlier, instruments).filter(F.col("session_date") < F.lit(start))
        before = earlier.groupBy("symbol").agg(F.max("session_date").alias("session_date"))
        bars = bars.filter(F.col("ts") >= F.lit(dt.datetime.combine(start - dt.timedelta(days=1), dt.time())))
    if end is not None:
        bars = bars.filter(F.col("ts") < F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    dated = local_session_dates(bars, instruments)
    if start is not None:
        dated = dated.filter(F.col("session_date") >= F.lit(start))
    if end is not None:
        dated = dated.filter(F.col("session_date") < F.lit(end))
    attached = attach_actions(dated.drop("fetched_at"), actions, instruments, before=before, end=end, tasks=tasks)
    filled = attached.withColumn("volume", F.coalesce(F.col("volume"), F.lit(0).cast("bigint")))
    return with_returns(filled).select(*HISTORY_COLS)


def write_history(history: DataFrame, path: str) -> None:
    """Write the history table partitioned by month of ``session_date``.

    Rows are range-partitioned on (month, symbol): each task holds a
    contiguous run of one or two months, so it writes few files, and a month
    with many symbols is split across tasks instead of landing in one.  Mode
    overwrite: a rerun replaces the table.
    """
    (
        history.withColumn("month", F.trunc("session_date", "month"))
        .repartitionByRange("month", "symbol")
        .sortWithinPartitions("month", "symbol", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("month")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*HISTORY_COLS)


#: Calendar units that daily bars roll up into, by interval token.
RESAMPLE_UNITS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def resample_history(history: DataFrame, unit: str = "week") -> DataFrame:
    """Roll daily history rows up to calendar ``unit`` periods (``week``
    starting Monday, ``month`` or ``quarter``) of ``session_date``.

    First open, last close and adj_close by ts (even if NULL), max high, min
    low, summed volume and cash actions, product of non-zero split ratios (0.0
    if none).  Columns absent from ``history`` (after adjustment, say) are
    left out.  ``period_start`` is the first day of the period.
    """
    if unit not in ("week", "month", "quarter"):
        raise ValueError("unit must be week, month or quarter")
    cols = set(history.columns)
    aggs = []
    if "open" in cols:
        aggs.append(F.min_by("open", "ts").alias("open"))
    if "high" in cols:
        aggs.append(F.max("high").alias("high"))
    if "low" in cols:
        aggs.append(F.min("low").alias("low"))
    for c in ("close", "adj_close"):
        if c in cols:
            aggs.append(F.max_by(c, "ts").alias(c))
    for c in ("volume", "dividends", "capital_gains"):
        if c in cols:
            aggs.append(F.sum(c).alias(c))
    if "stock_splits" in cols:
        aggs.append(
            F.coalesce(F.product(F.when(F.col("stock_splits") != 0, F.col("stock_splits"))), F.lit(0.0)).alias(
                "stock_splits"
            )
        )
    start = F.date_trunc(unit, F.col("session_date")).cast("date")
    return history.withColumn("period_start", start).groupBy("symbol", "period_start").agg(*aggs)


def weekly_bars(history: DataFrame) -> DataFrame:
    """Monday-starting weeks of ``session_date`` (see :func:`resample_history`)."""
    return resample_history(history, "week").withColumnRenamed("period_start", "week_start")


def monthly_bars(history: DataFrame) -> DataFrame:
    """Calendar months of ``session_date`` (see :func:`resample_history`)."""
    return resample_history(history, "month").withColumnRenamed("period_start", "month_start")


def quarterly_bars(history: DataFrame) -> DataFrame:
    """Calendar quarters of ``session_date`` (see :func:`resample_history`)."""
    return resample_history(history, "quarter").withColumnRenamed("period_start", "quarter_start")


def period_start(period: str, as_of: dt.date) -> dt.date | None:
    """First session date covered by a period token ending at ``as_of``:
    ``<n>d``, ``<n>wk``, ``<n>mo``, ``<n>y`` (calendar arithmetic), ``ytd`` or
    ``max`` (99 years).  ``None`` means no lower bound."""
    token = period.strip().lower()
    if token == "ytd":
        return dt.date(as_of.year, 1, 1)
    if token == "max":
        return _months_back(as_of, 99 * 12) + dt.timedelta(days=1)
    for suffix, months, days in (("wk", 0, 7), ("mo", 1, 0), ("y", 12, 0), ("d", 0, 1)):
        if token.endswith(suffix) and token[: -len(suffix)].isdigit():
            n = int(token[: -len(suffix)])
            if months:
                return _months_back(as_of, n * months) + dt.timedelta(days=1)
            return as_of - dt.timedelta(days=n * days) + dt.timedelta(days=1)
    raise ValueError(f"unknown period {period!r}")


def _months_back(d: dt.date, months: int) -> dt.date:
    """``d`` minus whole calendar months, clamped to the month's last day."""
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    month = m + 1
    last = (dt.date(y + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, month, min(d.day, last))


def action_rows(history: DataFrame, kind: str | None = None) -> DataFrame:
    """Bars that carry an action: one kind (``dividends``, ``capital_gains``,
    ``stock_splits``) or any of them."""
    if kind is None:
        cond = (F.col("dividends") > 0) | (F.col("capital_gains") > 0) | (F.col("stock_splits") > 0)
        return history.filter(cond).select("symbol", "ts", *ACTION_COLS)
    return history.filter(F.col(kind) > 0).select("symbol", "ts", kind)
