"""Price repair: undo vendor unit mix-ups, unit switches and missed split or
dividend adjustments, and refill zero or missing cells from finer bars.

Every operator takes bars (or history rows) that are already hash-partitioned
by ``symbol`` and works with per-symbol windows, so none of them shuffles the
bars again.  Each adds or updates a ``repaired`` flag: true where any value of
the row changed.  A value the operator cannot fix is left as it is.

Daily series are bounded by the calendar (about 250 bars a year), so the
whole-series windows used for per-symbol decisions stay small however many
symbols the table holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div
from tickframe.operators.bars import by_symbol

PRICE_COLS = ("open", "high", "low", "close", "adj_close")
#: Ring order of the price columns for the 3x3 neighbourhood of a cell.
RING = ("high", "open", "low", "close", "adj_close")

def _by_time() -> Window:
    return Window.partitionBy("symbol").orderBy("ts")


def _from_last() -> Window:
    """Newest first: a total over all later rows then grows row by row, where a
    frame that ends at the last row would be added up anew for each row."""
    return Window.partitionBy("symbol").orderBy(F.desc("ts"))


def _series() -> Window:
    return Window.partitionBy("symbol")


def _within(ratio: Column, target: float, tolerance: float) -> Column:
    """``ratio`` lies within ``tolerance`` (relative) of ``target``."""
    return F.abs(ratio / F.lit(target) - 1) <= tolerance


def _mark(df: DataFrame, before: dict[str, str]) -> DataFrame:
    """Set ``repaired`` where any column differs from its saved original
    (``before`` maps column -> saved column); keep an earlier ``True``."""
    changed = F.lit(False)
    for c, saved in before.items():
        changed = changed | ~F.col(c).eqNullSafe(F.col(saved))
    if "repaired" in df.columns:
        changed = F.col("repaired") | changed
    return df.withColumn("repaired", changed).drop(*before.values())


def _save(df: DataFrame, cols) -> tuple[DataFrame, dict[str, str]]:
    saved = {c: f"_orig_{c}" for c in cols if c in df.columns}
    return df.withColumns({s: F.col(c) for c, s in saved.items()}), saved


def _scale(df: DataFrame, scale: Column) -> DataFrame:
    """Multiply prices by ``scale`` and divide volume by it (rounded); a NULL
    scale leaves the row alone."""
    updates = {c: F.when(scale.isNotNull(), F.col(c) * scale).otherwise(F.col(c)) for c in PRICE_COLS if c in df.columns}
    if "volume" in df.columns:
        updates["volume"] = F.when(
            scale.isNotNull(), F.round(F.col("volume") / scale).cast("bigint")
        ).otherwise(F.col("volume"))
    return df.withColumns(updates)


def unit_switch(bars: DataFrame, factor: float = 100.0, tolerance: float = 0.1) -> DataFrame:
    """Undo a lasting change of price unit (pence to pounds and back).

    Per symbol by ``ts``: ``r`` is close over the previous non-zero close; a step
    is ``r`` within ``tolerance`` of ``factor`` (up) or ``1/factor`` (down).  A
    bar's level is the net number of steps after it; prices are multiplied by
    ``factor**level`` and volume divided by it, so every bar ends up in the unit
    of the newest bar.  Zero or NULL closes neither make nor break steps.
    """
    c = F.col("close")
    valid = c.isNotNull() & (c != 0)
    prev = F.last(F.when(valid, c), ignorenulls=True).over(_by_time().rowsBetween(Window.unboundedPreceding, -1))
    r = safe_div(c, prev)
    step = F.when(valid & prev.isNotNull() & _within(r, factor, tolerance), 1).when(
        valid & prev.isNotNull() & _within(r, 1.0 / factor, tolerance), -1
    ).otherwise(0)
    staged, saved = _save(bars.withColumn("_step", step), PRICE_COLS + ("volume",))
    level = F.coalesce(F.sum("_step").over(_from_last().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    staged = staged.withColumn("_level", level)
    scale = F.when(F.col("_level") != 0, F.pow(F.lit(factor), F.col("_level")))
    return _mark(_scale(staged, scale), saved).drop("_step", "_level")


def _mixup_directions(bars: DataFrame, factor: float, step_size: float) -> tuple[DataFrame, list[str]]:
    """Adds ``_mix_<col>``: 1 where the cell is ``factor`` too large against its
    3x3 neighbourhood median, -1 where it is ``factor`` too small, else 0.

    Old bars have an ``adj_close`` well below their close.  It is compared at the
    level of the close: times the middle close/adj_close ratio of the three bars."""
    present = [c for c in RING if c in bars.columns]
    neighbour = {}
    for c in present:
        neighbour[f"_p_{c}"] = F.coalesce(F.lag(c).over(_by_time()), F.col(c))
        neighbour[f"_n_{c}"] = F.coalesce(F.lead(c).over(_by_time()), F.col(c))
    level = F.lit(1.0)
    if {"close", "adj_close"} <= set(present):
        now = safe_div(F.col("close"), F.col("adj_close"))
        before, after = F.lag(now).over(_by_time()), F.lead(now).over(_by_time())
        middle = F.greatest(F.least(before, now), F.least(F.greatest(before, now), after))
        level = F.when(before.isNotNull() & now.isNotNull() & after.isNotNull(), middle).otherwise(F.coalesce(before, after, now, F.lit(1.0)))
    staged = bars.withColumns({**neighbour, "_adj_level": level})
    has_zero = F.lit(False)
    for c in present:
        has_zero = has_zero | F.coalesce(F.col(c) == 0, F.lit(False))

    def at_level(c: str, bar: str = "") -> Column:
        return F.col(bar + c) * F.col("_adj_level") if c == "adj_close" else F.col(bar + c)

    directions = {}
    k = len(present)
    for j, c in enumerate(present):
        ring_cols = [present[(j - 1) % k], c, present[(j + 1) % k]]
        cells = [at_level(rc, p) for rc in ring_cols for p in ("_p_", "", "_n_")]
        # sort_array (compiled, unlike lambda functions) puts NULLs first, so
        # the lower median of the present values sits after the NULLs.
        present_n = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in cells), F.lit(0))
        vals = F.sort_array(F.array(*cells))
        median = F.element_at(vals, (F.lit(len(cells)) - present_n + F.floor((present_n + 1) / 2)).cast("int"))
        ratio = safe_div(at_level(c), F.when(present_n > 0, median))
        big = F.round(ratio / step_size) * step_size == factor
        small = F.round(safe_div(F.lit(1.0), ratio) / step_size) * step_size == factor
        directions[f"_mix_{c}"] = (
            F.when(~has_zero & F.coalesce(big, F.lit(False)), 1)
            .when(~has_zero & F.coalesce(small, F.lit(False)), -1)
            .otherwise(0)
        )
    temps = ["_adj_level"] + [f"{p}{c}" for c in present for p in ("_p_", "_n_")]
    return staged.withColumns(directions).drop(*temps), present


def mixup_flags(bars: DataFrame, factor: float = 100.0, step_size: float = 20.0) -> DataFrame:
    """Adds ``_bad_<col>`` for every price cell the unit mix-up detector flags
    (see :func:`unit_mixups`), for refilling by :func:`reconstruct_intervals`."""
    staged, present = _mixup_directions(bars, factor, step_size)
    return staged.withColumns({f"_bad_{c}": F.col(f"_mix_{c}") != 0 for c in present}).drop(
        *[f"_mix_{c}" for c in present]
    )


def unit_mixups(bars: DataFrame, factor: float = 100.0, step_size: float = 20.0) -> DataFrame:
    """Fix isolated cells off by ``factor`` against their 3x3 neighbourhood.

    A cell's neighbourhood is the previous, current and next bar (the edge bar
    repeats at either end) times its own column and the two beside it in the
    ring high, open, low, close, adj_close.  The cell is flagged when its ratio
    to the neighbourhood median, or the reciprocal, rounds to ``factor`` in
    steps of ``step_size``; rows holding a zero price are skipped.  A flagged
    cell is divided (too large) or multiplied (too small) by ``factor``; on a
    fixed row high and low are widened to enclose open and close.
    """
    staged, present = _mixup_directions(bars, factor, step_size)
    staged, saved = _save(staged, PRICE_COLS)
    fixes = {
        c: F.when(F.col(f"_mix_{c}") == 1, F.col(c) / factor)
        .when(F.col(f"_mix_{c}") == -1, F.col(c) * factor)
        .otherwise(F.col(c))
        for c in present
    }
    fixed = staged.withColumns(fixes)
    touched = F.lit(False)
    for c in present:
        touched = touched | (F.col(f"_mix_{c}") != 0)
    if {"high", "low", "open", "close"} <= set(present):
        fixed = fixed.withColumns(
            {
                "high": F.when(touched, F.greatest("high", "open", "close")).otherwise(F.col("high")),
                "low": F.when(touched, F.least("low", "open", "close")).otherwise(F.col("low")),
            }
        )
    return _mark(fixed.drop(*[f"_mix_{c}" for c in present]), saved)


def bad_split(history: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Undo a missed (or doubled) adjustment for each symbol's latest split.

    ``f`` is ``stock_splits`` of the latest bar with a ratio other than 0 or 1;
    symbols without one, or without a bar after it, are left alone.  With ``r``
    the split bar's close over the previous bar's close: ``r`` near ``1/f``
    means earlier bars were never adjusted (prices divided by ``f``, volume
    multiplied), ``r`` near ``f`` means they were adjusted twice (the reverse).
    """
    cond = (F.col("stock_splits") > 0) & (F.col("stock_splits") != 1)
    staged = history.withColumn("_prev_close", F.lag("close").over(_by_time())).withColumns(
        {"_split_ts": F.max(F.when(cond, F.col("ts"))).over(_series()), "_last_ts": F.max("ts").over(_series())}
    )
    at_split = F.col("ts") == F.col("_split_ts")
    staged = staged.withColumns(
        {
            "_f": F.max(F.when(at_split, F.col("stock_splits"))).over(_series()),
            "_r": F.max(F.when(at_split, safe_div(F.col("close"), F.col("_prev_close")))).over(_series()),
        }
    )
    f, r = F.col("_f"), F.col("_r")
    applies = (F.col("ts") < F.col("_split_ts")) & (F.col("_last_ts") > F.col("_split_ts"))
    scale = F.when(applies & _within(r * f, 1.0, tolerance), 1.0 / f).when(applies & _within(safe_div(r, f), 1.0, tolerance), f)
    staged, saved = _save(staged, PRICE_COLS + ("volume",))
    return _mark(_scale(staged, scale), saved).drop("_prev_close", "_split_ts", "_last_ts", "_f", "_r")


def missing_dividend_adjust(history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Apply a dividend adjustment the vendor left out of ``adj_close``.

    For the last dividend bar D of a symbol: when ``close == adj_close`` on more
    than ``threshold`` of the bars from the previous dividend bar (or the first
    bar) up to D, ``adj_close`` of every bar before D is multiplied by
    ``1 - dividend(D) / close before D``.  Nothing changes when that close is
    NULL or zero or the factor is outside (0, 1).
    """
    div = F.col("dividends") > 0
    staged = history.withColumn("_prev_close", F.lag("close").over(_by_time())).withColumns(
        {"_d_ts": F.max(F.when(div, F.col("ts"))).over(_series()), "_first_ts": F.min("ts").over(_series())}
    )
    staged = staged.withColumn("_p_ts", F.max(F.when(div & (F.col("ts") < F.col("_d_ts")), F.col("ts"))).over(_series()))
    lo = F.coalesce(F.col("_p_ts"), F.col("_first_ts"))
    in_range = (F.col("ts") >= lo) & (F.col("ts") <= F.col("_d_ts"))
    same = in_range & F.coalesce(F.col("close") == F.col("adj_close"), F.lit(False))
    at_d = F.col("ts") == F.col("_d_ts")
    staged = staged.withColumns(
        {
            "_share": safe_div(
                F.sum(F.when(same, 1).otherwise(0)).over(_series()).cast("double"),
                F.sum(F.when(in_range, 1).otherwise(0)).over(_series()).cast("double"),
            ),
            "_factor": 1 - safe_div(
                F.max(F.when(at_d, F.col("dividends"))).over(_series()),
                F.max(F.when(at_d, F.col("_prev_close"))).over(_series()),
            ),
        }
    )
    factor = F.col("_factor")
    applies = (F.col("ts") < F.col("_d_ts")) & (F.col("_share") > threshold) & (factor > 0) & (factor < 1)
    staged, saved = _save(staged, ("adj_close",))
    fixed = staged.withColumn("adj_close", F.when(applies, F.col("adj_close") * factor).otherwise(F.col("adj_close")))
    return _mark(fixed, saved).drop("_prev_close", "_d_ts", "_first_ts", "_p_ts", "_share", "_factor")


def zero_flags(bars: DataFrame) -> DataFrame:
    """Flag bad cells: ``_bad_<price>`` for zero or missing prices and
    ``_bad_volume`` for zero or missing volume on a bar with a range.  On the day of
    a split there must have been trading, so all prices of a bar without a range are
    bad then (if ``bars`` have ``stock_splits``).  Symbols with no good bar at all
    cannot be calibrated and get no flags."""
    has_range = F.coalesce(F.col("high") != F.col("low"), F.lit(False))
    flat_split = (F.col("stock_splits") != 0) & ~has_range if "stock_splits" in bars.columns else F.lit(False)
    flags = {f"_bad_{c}": F.coalesce(F.col(c) == 0, F.lit(True)) | F.coalesce(flat_split, F.lit(False)) for c in PRICE_COLS}
    flags["_bad_volume"] = has_range & F.coalesce(F.col("volume") == 0, F.lit(True))
    staged = bars.withColumns(flags)
    bad_row = F.lit(False)
    for name in flags:
        bad_row = bad_row | F.col(name)
    staged = staged.withColumn("_good_any", F.max(F.when(~bad_row, 1).otherwise(0)).over(_series()) == 1)
    return staged.withColumns({n: F.col(n) & F.col("_good_any") for n in flags}).drop("_good_any")


def whole_ratio(ratio: Column) -> Column:
    """A price ratio rounded to one decimal, or to one over such a number below 1.

    Sources differ by splits and units (2, 10 or 100 times as much, or as little).
    """
    return F.when(ratio >= 1, F.round(ratio, 1)).when(ratio > 0, 1 / F.round(1 / ratio, 1))


def reconstruct_intervals(bars: DataFrame, *sources: DataFrame, tasks: int | None = None) -> DataFrame:
    """Refill flagged cells (``_bad_<col>`` columns) from finer bars rolled up to
    the same (symbol, session_date).

    ``sources`` come finest first; each holds one row per (symbol, session_date)
    with ``f_open, f_high, f_low, f_close, f_volume`` and ``f_count`` (how many
    prints or bars it sums up).  A cell takes the first source that covers it.
    Each source is calibrated apart: per symbol, the count-weighted mean of
    coarse/fine open and close ratios on unflagged bars, as :func:`whole_ratio`
    rounds it.  A refilled price is the fine value times it and a refilled volume
    the fine volume divided by it.  A refilled close also rebuilds ``adj_close``
    from the nearest unflagged bar's adjustment ratio.  Cells that no calibrated
    source covers stay as they are; the ``_bad_*`` columns are dropped.

    The fine bars meet the bars in one pass per symbol: all are unioned,
    ordered by (day, fine before bar), and each bar takes the latest fine row
    before it when that row is of its own day.  Each row costs O(1), the
    union takes one exchange on ``symbol`` that every later window reuses,
    and no bar row ever carries more than its own day's fine values.  ``tasks`` is
    how many tasks that exchange deals the symbols to.
    """
    joined = _attach_fine_days(bars, sources, tasks)
    fine = [F.col(f"_fine{i}") for i in range(len(sources))]
    bad_cols = [c for c in joined.columns if c.startswith("_bad_")]
    any_bad = F.lit(False)
    for c in bad_cols:
        any_bad = any_bad | F.col(c)
    calibrations = {}
    for i, f in enumerate(fine):
        pair = (safe_div(F.col("open"), f["f_open"]) + safe_div(F.col("close"), f["f_close"])) / 2
        weight = F.when(~any_bad & pair.isNotNull(), f["f_count"].cast("double"))
        calibrations[f"_calib{i}"] = whole_ratio(safe_div(F.sum(weight * pair).over(_series()), F.sum(weight).over(_series())))
    adj_ratio = F.when(~any_bad, safe_div(F.col("adj_close"), F.col("close")))
    staged = joined.withColumns({**calibrations, "_adj_ratio": adj_ratio}).withColumn(
        "_near_ratio",
        F.coalesce(
            F.last("_adj_ratio", ignorenulls=True).over(_by_time().rowsBetween(Window.unboundedPreceding, 0)),
            F.last("_adj_ratio", ignorenulls=True).over(_from_last().rowsBetween(Window.unboundedPreceding, 0)),
        ),
    )
    staged, saved = _save(staged, PRICE_COLS + ("volume",))
    updates = {}
    for c in ("open", "high", "low", "close"):
        flag = F.col(f"_bad_{c}") if f"_bad_{c}" in bad_cols else F.lit(False)
        refill = F.coalesce(*[f[f"f_{c}"] * F.col(k) for f, k in zip(fine, calibrations)])
        updates[c] = F.when(flag & refill.isNotNull(), refill).otherwise(F.col(c))
    vflag = F.col("_bad_volume") if "_bad_volume" in bad_cols else F.lit(False)
    vrefill = F.round(F.coalesce(*[safe_div(f["f_volume"].cast("double"), F.col(k)) for f, k in zip(fine, calibrations)])).cast("bigint")
    updates["volume"] = F.when(vflag & vrefill.isNotNull(), vrefill).otherwise(F.col("volume"))
    refilled = staged.withColumns(updates)
    close_changed = ~F.col("close").eqNullSafe(F.col(saved["close"]))
    aflag = F.col("_bad_adj_close") if "_bad_adj_close" in bad_cols else F.lit(False)
    rebuilt = F.col("close") * F.col("_near_ratio")
    refilled = refilled.withColumn(
        "adj_close",
        F.when((aflag | close_changed) & rebuilt.isNotNull() & (rebuilt != 0), rebuilt).otherwise(F.col("adj_close")),
    )
    temps = bad_cols + [f"_fine{i}" for i in range(len(sources))] + [*calibrations, "_adj_ratio", "_near_ratio"]
    return _mark(refilled, saved).drop(*temps)


def _attach_fine_days(bars: DataFrame, sources: tuple[DataFrame, ...], tasks: int | None) -> DataFrame:
    """Adds ``_fine<i>``, the row of the i-th source with the bar's (symbol,
    session_date), NULL where there is none."""
    marker, both = "_is_bar", bars.withColumn("_is_bar", F.lit(1))
    values = ("f_open", "f_high", "f_low", "f_close", "f_volume", "f_count")
    for i, source in enumerate(sources):
        row = F.struct(F.col("session_date").alias("day"), *values).alias(f"_fine{i}")
        both = both.unionByName(source.select("symbol", "session_date", row, F.lit(0).alias(marker)), allowMissingColumns=True)
    both = by_symbol(both, tasks)
    before = (
        Window.partitionBy("symbol")
        .orderBy("session_date", marker, "ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = {f"_fine{i}": F.last(f"_fine{i}", ignorenulls=True).over(before) for i in range(len(sources))}
    staged = both.withColumns({c: F.when(x["day"] == F.col("session_date"), x) for c, x in latest.items()})
    return staged.filter(F.col(marker) == 1).drop(marker)


def daily_from_bars(bars: DataFrame) -> DataFrame:
    """Roll intraday bars (with ``session_date``, one row per ``ts``) up to one fine
    daily bar per (symbol, session_date).  Bars without prices count for nothing."""
    priced = bars.filter((F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0))
    return priced.groupBy("symbol", "session_date").agg(
        F.min_by("open", "ts").alias("f_open"),
        F.max("high").alias("f_high"),
        F.min("low").alias("f_low"),
        F.max_by("close", "ts").alias("f_close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("f_volume"),
        F.count(F.lit(1)).alias("f_count"),
    )


def daily_from_prints(prints: DataFrame) -> DataFrame:
    """Roll trade prints (with ``session_date``) up to one fine daily bar per
    (symbol, session_date).  Every aggregate is partial, so a heavy symbol is
    reduced inside each task before the shuffle."""
    order = F.struct("ts", "trade_id")
    return prints.groupBy("symbol", "session_date").agg(
        F.min_by("price", order).alias("f_open"),
        F.max("price").alias("f_high"),
        F.min("price").alias("f_low"),
        F.max_by("price", order).alias("f_close"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("f_volume"),
        F.count(F.lit(1)).alias("f_count"),
    )
