"""Bar selection and cleaning: deduplication, local session dates, adjustment,
rounding, late-evening stamp fixes and the trailing live-bar fold.

Every operator keeps the bars hash-partitioned by ``symbol``: the first step
(:func:`dedupe_bars`) shuffles once on ``symbol`` and every later window or
per-symbol aggregate reuses that partitioning and the ``(symbol, ts)`` sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import DEFAULT_TZ, local_date, nan_to_null, safe_div

PRICE_COLS = ("open", "high", "low", "close", "adj_close")
BAR_COLS = ("symbol", "ts") + PRICE_COLS + ("volume",)


def by_symbol(rows: DataFrame, tasks: int | None) -> DataFrame:
    """``rows`` with each symbol in one of ``tasks`` tasks; without a number, Spark deals
    them when a window needs it.

    Bars are small once compressed, so tasks sized by what is shuffled would hold
    millions of them, and every sort of a chain of windows holds them again.
    """
    return rows.repartition(tasks, "symbol") if tasks else rows


def clean_bars(bars: DataFrame) -> DataFrame:
    """NaN prices become NULL; other columns pass through."""
    return bars.withColumns({c: nan_to_null(c) for c in PRICE_COLS if c in bars.columns})


def dedupe_bars(bars: DataFrame, keep: str = "last", keys: tuple[str, ...] = ("symbol", "ts")) -> DataFrame:
    """One row per ``(symbol, ts)``: the latest (``keep='last'``) or earliest
    (``keep='first'``) ``fetched_at``; ties go to the greatest close, then volume,
    NULL lowest.  Rows still tied (copies that differ only in a nulled cell)
    go to the greater adj_close, open, high, low, NULL lowest, so the most
    complete copy wins and reruns pick the same row.

    The pick is an aggregate (``max_by`` of the row by its rank), which Spark
    combines inside each task before the shuffle: a symbol, or a bar fetched
    again and again, holding a large share of all rows never lands whole in
    one task.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    cleaned = clean_bars(bars)
    fetched = F.col("fetched_at") if keep == "last" else -F.unix_micros("fetched_at")
    tiebreak = [c for c in ("close", "volume", "adj_close", "open", "high", "low") if c in cleaned.columns]
    rank = F.struct(fetched.alias("_fetched"), *[F.col(c) for c in tiebreak])
    rest = [c for c in cleaned.columns if c not in keys]
    picked = cleaned.groupBy(*keys).agg(F.max_by(F.struct(*rest), rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def with_timezone(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds ``tz``: the instrument's exchange zone, America/New_York if unknown.

    ``instruments`` has one row per symbol; only two columns cross the join, so
    the planner broadcasts it when its measured size allows and sort-merges
    otherwise (bars are already partitioned by symbol, so only the small side
    moves).
    """
    zones = instruments.select("symbol", F.col("timezone").alias("_tz"))
    return (
        bars.join(zones, "symbol", "left")
        .withColumn("tz", F.coalesce(F.col("_tz"), F.lit(DEFAULT_TZ)))
        .drop("_tz")
    )


def local_session_dates(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds ``session_date``: the calendar date of ``ts`` in the exchange zone."""
    return with_timezone(bars, instruments).withColumn("session_date", local_date("ts", "tz"))


def adjust_bars(bars: DataFrame, mode: str = "auto") -> DataFrame:
    """Scale open, high and low by ``adj_close / close``.

    ``mode='auto'``: close becomes adj_close.  ``mode='back'``: close stays raw.
    Either way ``adj_close`` is dropped.
    """
    ratio = safe_div(F.col("adj_close"), F.col("close"))
    out = bars.withColumns({c: F.col(c) * ratio for c in ("open", "high", "low")})
    if mode == "auto":
        out = out.withColumn("close", F.col("adj_close"))
    elif mode != "back":
        raise ValueError("mode must be 'auto' or 'back'")
    return out.drop("adj_close")


def round_half_away(x: F.Column, digits: F.Column) -> F.Column:
    """Round half away from zero to a per-row number of decimals.

    The value is scaled by ``10**digits`` first, so a decimal written as an
    exact half (``1.965``) rounds up even when its binary value lies just below
    the half; ``round`` itself takes only a constant scale.
    """
    scale = F.pow(F.lit(10.0), digits.cast("double"))
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def round_prices(bars: DataFrame, instruments: DataFrame, default_hint: int = 2) -> DataFrame:
    """Round prices to each symbol's ``price_hint`` decimals (2 when unknown)."""
    hints = instruments.select("symbol", F.col("price_hint").alias("_hint"))
    joined = bars.join(hints, "symbol", "left").withColumn("_hint", F.coalesce("_hint", F.lit(default_hint)))
    prices = [c for c in PRICE_COLS if c in bars.columns]
    return joined.withColumns({c: round_half_away(F.col(c), F.col("_hint")) for c in prices}).drop("_hint")


def fix_dst_stamps(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily bars stamped exactly 22:00 or 23:00 local time move to the next
    local midnight (``orig_ts`` keeps the stamp).  If two bars then share a
    timestamp the one with the later original stamp is kept."""
    z = with_timezone(bars, instruments)
    local = F.from_utc_timestamp("ts", F.col("tz"))
    second = F.unix_seconds(local)  # of local time, whatever the session's zone
    late = F.pmod(second, F.lit(86_400)).isin(22 * 3600, 23 * 3600) & (F.unix_micros(local) % 1_000_000 == 0)
    next_midnight = F.to_utc_timestamp(F.timestamp_seconds((F.floor(second / 86_400) + 1) * 86_400), F.col("tz"))
    moved = z.withColumn("orig_ts", F.col("ts")).withColumn("ts", F.when(late, next_midnight).otherwise(F.col("ts")))
    w = Window.partitionBy("symbol", "ts").orderBy(F.col("orig_ts").desc())
    return moved.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick", "tz")


def merge_live_bar(bars: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """Fold a symbol's trailing live bar into the bar of the same interval.

    Daily bars (``interval_seconds`` None) share an interval when they share
    ``session_date``; the later (live) bar then stands for the day and the
    earlier one is dropped.  Intraday bars share an interval when their ``ts``
    falls in the same UTC-aligned ``interval_seconds`` bucket; the two fold
    into the earlier bar: its open and ts, the higher high, the lower low, the
    later close and adj_close, and the summed volume.
    """
    w_desc = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    if interval_seconds is None:
        ranked = bars.withColumn("_r", F.row_number().over(w_desc)).withColumn(
            "_next_date", F.lag("session_date", 1).over(w_desc)
        )
        drop = (F.col("_r") == 2) & (F.col("_next_date") == F.col("session_date"))
        return ranked.filter(~F.coalesce(drop, F.lit(False))).drop("_r", "_next_date")
    bucket = F.floor(F.unix_micros("ts") / (interval_seconds * 1_000_000))
    later = {c: F.lag(c, 1).over(w_desc) for c in ("high", "low", "close", "adj_close", "volume") if c in bars.columns}
    ranked = bars.withColumns(
        {
            "_r": F.row_number().over(w_desc),
            "_b": bucket,
            "_next_b": F.lag(bucket, 1).over(w_desc),
            "_prev_b": F.lead(bucket, 1).over(w_desc),
        }
    ).withColumns({f"_later_{c}": e for c, e in later.items()})
    fold = (F.col("_r") == 2) & F.coalesce(F.col("_next_b") == F.col("_b"), F.lit(False))
    gone = (F.col("_r") == 1) & F.coalesce(F.col("_prev_b") == F.col("_b"), F.lit(False))
    folded = ranked.withColumns(
        {
            **({"high": F.when(fold, F.greatest("high", "_later_high")).otherwise(F.col("high"))} if "high" in later else {}),
            **({"low": F.when(fold, F.least("low", "_later_low")).otherwise(F.col("low"))} if "low" in later else {}),
            **{c: F.when(fold, F.col(f"_later_{c}")).otherwise(F.col(c)) for c in ("close", "adj_close") if c in later},
            **(
                {"volume": F.when(fold, F.coalesce(F.col("volume"), F.lit(0)) + F.coalesce(F.col("_later_volume"), F.lit(0)))
                 .otherwise(F.col("volume"))}
                if "volume" in later else {}
            ),
        }
    )
    return folded.filter(~gone).drop("_r", "_b", "_next_b", "_prev_b", *[f"_later_{c}" for c in later])


def drop_empty_bars(history: DataFrame) -> DataFrame:
    """Drop bars whose prices, volume and actions are all NULL or zero."""
    cols = list(PRICE_COLS) + ["volume", "dividends", "capital_gains", "stock_splits"]
    empty = F.lit(True)
    for c in [c for c in cols if c in history.columns]:
        empty = empty & (F.col(c).isNull() | (F.col(c) == 0))
    return history.filter(~empty)


def with_returns(bars: DataFrame) -> DataFrame:
    """``returns = close / previous close - 1`` by ts; NULL on the first row and
    where either close is NULL or zero."""
    w = Window.partitionBy("symbol").orderBy("ts")
    prev = F.lag("close", 1).over(w)
    return bars.withColumn(
        "returns", F.when(F.col("close") != 0, safe_div(F.col("close"), prev) - 1)
    )
