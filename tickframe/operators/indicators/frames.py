"""Row-wise, lagged, cumulative and sliding-frame indicators.

All of these are plain window expressions over ``partitionBy(symbol).orderBy(ts)``,
so they stay in the JVM inside whole-stage code generation, and every
indicator of a batch shares one exchange and one sort.

Shared rules:

* windows count rows, not days;
* a frame holding a NULL input gives NULL, and so does a frame that is not yet
  full (``count(x) over frame == n`` checks both at once);
* a zero denominator gives NULL unless an indicator says otherwise;
* variances are population variances.

Column defaults: ``A`` is ``adj_close``, ``C`` is raw ``close``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div

KEYS = ("symbol",)
ORDER = "ts"


def series_window(keys=KEYS, order=ORDER):
    return Window.partitionBy(*keys).orderBy(order)


def rows(n: int, keys=KEYS, order=ORDER):
    """The trailing frame of ``n`` rows ending at the current row."""
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def cumulative(keys=KEYS, order=ORDER):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def _running_difference(agg, x: Column, n: int, keys, order) -> Column:
    """``agg`` over the trailing n-row frame as the difference of two running
    totals.  Spark grows a frame that starts at the first row one row at a
    time, while a sliding frame is re-aggregated for every row (n steps per
    row), so this costs O(1) per row at any ``n``."""
    w = series_window(keys, order)
    upto = agg(x).over(w.rowsBetween(Window.unboundedPreceding, 0))
    before = agg(x).over(w.rowsBetween(Window.unboundedPreceding, -n))
    return upto - F.coalesce(before, F.lit(0))


def trailing_count(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Non-NULL values of ``x`` among the trailing ``n`` rows (exact)."""
    return _running_difference(F.count, x, n, keys, order)


def trailing_sum(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Sum of the non-NULL values of ``x`` among the trailing ``n`` rows; NULL
    when there are none.

    Each frame is summed afresh, so that a huge or infinite value leaves no trace
    once it has left the frame.  Long frames take :func:`with_long_means`.
    """
    return F.sum(x).over(rows(n, keys, order))


def with_long_means(df: DataFrame, column: str, means: dict[str, int]) -> DataFrame:
    """Adds a mean of the trailing n rows for every ``name: n``, as :func:`frame_mean`
    does, in a number of steps per row that grows with log n.

    Sums of 1, 2, 4, ... rows are each made of two sums half as long; a frame is then
    put together from such blocks, which do not overlap.
    """
    w = series_window()
    part = lambda c, back: F.coalesce(F.lag(c, back).over(w), F.lit(0.0)) if back else F.col(c)
    df, size = df.withColumn("_sum1", F.coalesce(F.col(column), F.lit(0.0))), 1
    while 2 * size <= max(means.values()):
        df = df.withColumn(f"_sum{2 * size}", part(f"_sum{size}", 0) + part(f"_sum{size}", size))
        size *= 2
    totals = {}
    for name, n in means.items():
        blocks = [1 << k for k in reversed(range(n.bit_length())) if n >> k & 1]
        total = sum((part(f"_sum{b}", sum(blocks[:i])) for i, b in enumerate(blocks)), F.lit(0.0))
        totals[name] = full(F.col(column), n, total / n)
    return df.withColumns(totals).drop(*[f"_sum{1 << k}" for k in range(size.bit_length())])


def full(x: Column, n: int, value: Column, keys=KEYS, order=ORDER) -> Column:
    """``value`` where the n-row frame is full and free of NULLs, else NULL."""
    return F.when(trailing_count(x, n, keys, order) == n, value)


def frame_mean(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    return full(x, n, trailing_sum(x, n, keys, order) / n, keys, order)


def frame_sum(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    return full(x, n, trailing_sum(x, n, keys, order), keys, order)


def frame_wma(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Weights 1..n, newest heaviest; NULL unless the frame is full and free of
    NULLs.

    The weighted sum is n compiled ``lag`` terms added oldest first."""
    w = series_window(keys, order)
    total = F.lit(0.0)
    for back in range(n - 1, 0, -1):
        total = total + F.lag(x, back).over(w) * float(n - back)
    total = total + x * float(n)
    return F.when(trailing_count(x, n, keys, order) == n, total / (n * (n + 1) / 2.0))


def frame_mean_deviation(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Mean absolute deviation about the frame's own mean."""
    values = F.collect_list(x).over(rows(n, keys, order))
    mean = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v) / F.size(values)
    dev = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.abs(v - mean)) / F.size(values)
    return F.when(F.size(values) == n, dev)


def lag(x: Column, k: int = 1, keys=KEYS, order=ORDER) -> Column:
    return F.lag(x, k).over(series_window(keys, order))


def _drop(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def price_transforms(df: DataFrame) -> DataFrame:
    """Average, median, typical and weighted prices, balance of power and the
    market facilitation index, all row-wise."""
    o, h, l, a, c, v = (F.col(x) for x in ("open", "high", "low", "adj_close", "close", "volume"))
    return df.withColumns(
        {
            "avg_price": (o + h + l + a) / 4,
            "median_price": (h + l) / 2,
            "typical_price": (h + l + a) / 3,
            "weighted_close": (h + l + 2 * a) / 4,
            "wc_price": (h + l + 2 * c) / 4,
            "bop": F.when(h <= l, F.lit(0.0)).otherwise(safe_div(a - o, h - l)),
            "market_facilitation": safe_div(h - l, v.cast("double")),
        }
    )


def momentum(df: DataFrame, column: str = "adj_close", mom_n: int = 5, roc_n: int = 20, names=("mom", "roc", "rocr")):
    x = F.col(column)
    prev_mom, prev_roc = lag(x, mom_n), lag(x, roc_n)
    return df.withColumns(
        {names[0]: x - prev_mom, names[1]: safe_div(x - prev_roc, prev_roc), names[2]: safe_div(x, prev_roc)}
    )


def rolling_statistics(df: DataFrame, column: str = "adj_close", n: int = 20, prefix: str = "") -> DataFrame:
    x = F.col(column)
    frame = rows(n)
    var = full(x, n, F.var_pop(x).over(frame))
    return df.withColumns(
        {
            f"{prefix}sum": frame_sum(x, n),
            f"{prefix}min": full(x, n, F.min(x).over(frame)),
            f"{prefix}max": full(x, n, F.max(x).over(frame)),
            f"{prefix}var": var,
            f"{prefix}stddev": F.sqrt(var),
            f"{prefix}stderr": F.sqrt(var) / math.sqrt(n),
            f"{prefix}md": frame_mean_deviation(x, n),
        }
    )


def trailing_mean(x: Column, n: int, keys=KEYS, order=ORDER) -> Column:
    """Mean of up to ``n`` rows, no warm-up; a NULL in the frame gives NULL."""
    present = trailing_count(x, n, keys, order)
    rows_in_frame = trailing_count(F.lit(1), n, keys, order)
    return F.when(present == rows_in_frame, trailing_sum(x, n, keys, order) / present)


def moving_averages(df: DataFrame, column: str = "adj_close", n: int = 20, short_n: int = 5) -> DataFrame:
    """Trailing means, SMA, WMA, triangular, Hull and volume-weighted averages."""
    x, v = F.col(column), F.col("volume").cast("double")
    k = math.ceil(n / 2)
    half, root = short_n // 2, int(math.floor(math.sqrt(short_n)))
    staged = df.withColumns(
        {
            "moving_avg": trailing_mean(x, n),
            "avg_volume": trailing_mean(v, n),
            "sma": frame_mean(x, n),
            "wma": frame_wma(x, short_n),
            "_trima_inner": frame_mean(x, k),
            "_hma_inner": 2 * frame_wma(x, half) - frame_wma(x, short_n),
            "_av": x * v,
        }
    )
    return staged.withColumns(
        {
            "trima": frame_mean(F.col("_trima_inner"), n + 1 - k),
            "hma": frame_wma(F.col("_hma_inner"), root),
            "vwma": full(F.col("_av"), n, safe_div(trailing_sum(F.col("_av"), n), trailing_sum(v, n))),
        }
    ).drop("_trima_inner", "_hma_inner", "_av")


def bollinger_bands(df: DataFrame, column: str = "adj_close", n: int = 20, k: float = 1.0, names=("lower", "middle", "upper")):
    x = F.col(column)
    mid = frame_mean(x, n)
    sd = full(x, n, F.stddev_pop(x).over(rows(n)))
    return df.withColumns({names[0]: mid - k * sd, names[1]: mid, names[2]: mid + k * sd})


def volume_accumulation(df: DataFrame) -> DataFrame:
    """Running accumulation/distribution, on-balance volume, Williams A/D and the
    negative and positive volume indexes.  A NULL input adds nothing and the
    row keeps the running value."""
    h, l, a, c = (F.col(x) for x in ("high", "low", "adj_close", "close"))
    v = F.col("volume").cast("double")
    prev_a, prev_c, prev_v = lag(a), lag(c), lag(v)
    first = F.row_number().over(series_window()) == 1
    staged = df.withColumns(
        {
            "_ad": F.when(h == l, F.when(v.isNotNull() & a.isNotNull(), F.lit(0.0))).otherwise(
                safe_div(v * (2 * a - h - l), h - l)
            ),
            "_obv": F.signum(a - prev_a) * v,
            "_wad": F.when(c > prev_c, c - F.least(prev_c, l))
            .when(c < prev_c, c - F.greatest(prev_c, h))
            .when((c == prev_c) & h.isNotNull() & l.isNotNull(), F.lit(0.0)),
            "_nvi": F.when((v < prev_v) & a.isNotNull(), safe_div(a, prev_a)),
            "_pvi": F.when((v > prev_v) & a.isNotNull(), safe_div(a, prev_a)),
            "_first": first,
        }
    )
    run = cumulative()
    return staged.withColumns(
        {
            "ad": F.coalesce(F.sum("_ad").over(run), F.lit(0.0)),
            "obv": F.coalesce(F.sum("_obv").over(run), F.lit(0.0)),
            "wad": F.when(~F.col("_first"), F.coalesce(F.sum("_wad").over(run), F.lit(0.0))),
            "nvi": 1000.0 * F.coalesce(F.product("_nvi").over(run), F.lit(1.0)),
            "pvi": 1000.0 * F.coalesce(F.product("_pvi").over(run), F.lit(1.0)),
        }
    ).drop("_ad", "_obv", "_wad", "_nvi", "_pvi", "_first")


def oscillators(df: DataFrame, column: str = "adj_close", n: int = 20) -> DataFrame:
    """Awesome oscillator, detrended price, qstick, Chande momentum, CCI and Williams %R."""
    x, h, l, o, c, a = (F.col(k) for k in (column, "high", "low", "open", "close", "adj_close"))
    k = n // 2 + 1
    staged = df.withColumns(
        {"_mp": (h + l) / 2, "_tp": (h + l + a) / 3, "_co": c - o, "_dx": x - lag(x), "_lagk": lag(x, k)}
    )
    mp, tp, dx = F.col("_mp"), F.col("_tp"), F.col("_dx")
    frame = rows(n)
    max_h, min_l = F.max(h).over(frame), F.min(l).over(frame)
    hl_full = (trailing_count(h, n) == n) & (trailing_count(l, n) == n) & c.isNotNull()
    return staged.withColumns(
        {
            "ao": frame_mean(mp, 5) - frame_mean(mp, 34),
            "dpo": F.col("_lagk") - frame_mean(x, n),
            "qstick": frame_mean(F.col("_co"), n),
            "cmo": full(dx, n, 100 * safe_div(trailing_sum(dx, n), trailing_sum(F.abs(dx), n))),
            # On flat prices the mean deviation is rounding noise, not a measure.
            "cci": F.when(
                F.max(tp).over(rows(n)) != F.min(tp).over(rows(n)),
                safe_div(tp - frame_mean(tp, n), 0.015 * frame_mean_deviation(tp, n)),
            ),
            "willr": F.when(
                hl_full, F.when(max_h == min_l, F.lit(0.0)).otherwise(-100 * safe_div(max_h - c, max_h - min_l))
            ),
        }
    ).drop("_mp", "_tp", "_co", "_dx", "_lagk")


def money_flow_index(df: DataFrame, n: int = 20, name: str = "mfi") -> DataFrame:
    h, l, a = F.col("high"), F.col("low"), F.col("adj_close")
    v = F.col("volume").cast("double")
    staged = df.withColumn("_tp", (h + l + a) / 3)
    tp, prev = F.col("_tp"), lag(F.col("_tp"))
    flow = tp * v
    staged = staged.withColumns(
        {
            "_up": F.when(tp > prev, flow).when(tp <= prev, F.when(flow.isNotNull(), F.lit(0.0))),
            "_down": F.when(tp < prev, flow).when(tp >= prev, F.when(flow.isNotNull(), F.lit(0.0))),
        }
    )
    up, down = frame_sum(F.col("_up"), n), frame_sum(F.col("_down"), n)
    return staged.withColumn(name, 100 * safe_div(up, up + down)).drop("_tp", "_up", "_down")


def aroon(df: DataFrame, n: int = 20, names=("aroon_down", "aroon_up", "aroon_osc")) -> DataFrame:
    """Aroon over n+1 rows: 100 * (n - rows since the extreme) / n, ties to the latest row."""
    w = series_window()
    staged = df.withColumn("_rn", F.row_number().over(w))
    frame = rows(n + 1)
    best_h = F.max(F.struct(F.col("high"), F.col("_rn"))).over(frame)
    best_l = F.max(F.struct(-F.col("low"), F.col("_rn"))).over(frame)
    ok_h = trailing_count(F.col("high"), n + 1) == n + 1
    ok_l = trailing_count(F.col("low"), n + 1) == n + 1
    up = F.when(ok_h, 100.0 * (n - (F.col("_rn") - best_h["_rn"])) / n)
    down = F.when(ok_l, 100.0 * (n - (F.col("_rn") - best_l["_rn"])) / n)
    return (
        staged.withColumns({names[0]: down, names[1]: up})
        .withColumn(names[2], F.col(names[1]) - F.col(names[0]))
        .drop("_rn")
    )


def ultimate_oscillator(df: DataFrame, s: int = 5, m: int = 12, l: int = 26, name: str = "ultosc") -> DataFrame:
    h, lo, a = F.col("high"), F.col("low"), F.col("adj_close")
    prev = lag(a)
    known = prev.isNotNull() & h.isNotNull() & lo.isNotNull() & a.isNotNull()
    low_ref = F.when(known, F.least(lo, prev))
    staged = df.withColumns(
        {"_bp": F.when(known, a - low_ref), "_tr": F.when(known, F.greatest(h, prev) - low_ref)}
    )

    def avg_ratio(w: int) -> Column:
        return safe_div(frame_sum(F.col("_bp"), w), frame_sum(F.col("_tr"), w))

    value = 100 * (4 * avg_ratio(s) + 2 * avg_ratio(m) + avg_ratio(l)) / 7
    return staged.withColumn(name, value).drop("_bp", "_tr")


def volatility_measures(df: DataFrame, column: str = "adj_close", n: int = 20, vs: int = 5, vl: int = 20) -> DataFrame:
    """Vertical horizontal filter, annualised volatility and the volume oscillator."""
    x, a = F.col(column), F.col("adj_close")
    v = F.col("volume").cast("double")
    staged = df.withColumns({"_adx": F.abs(x - lag(x)), "_ret": safe_div(a, lag(a)) - 1})
    frame = rows(n)
    vhf = full(
        F.col("_adx"),
        n,
        safe_div(F.max(x).over(frame) - F.min(x).over(frame), trailing_sum(F.col("_adx"), n)),
    )
    long_v = frame_mean(v, vl)
    return staged.withColumns(
        {
            "vhf": vhf,
            "volatility": math.sqrt(252) * full(F.col("_ret"), n, F.stddev_pop("_ret").over(frame)),
            "vosc": 100 * safe_div(frame_mean(v, vs) - long_v, long_v),
        }
    ).drop("_adx", "_ret")


def linear_regression(df: DataFrame, column: str = "adj_close", n: int = 20) -> DataFrame:
    """Least-squares line of the last n values against 0..n-1.

    The slope is ``6 (WMA - SMA) / (n - 1)``, which follows from the normal
    equations and avoids cancelling large running sums.
    """
    x, a = F.col(column), F.col("adj_close")
    sma = frame_mean(x, n)
    slope = 6 * (frame_wma(x, n) - sma) / (n - 1)
    staged = df.withColumns({"slope": slope, "_sma": sma})
    b, m = F.col("slope"), F.col("_sma")
    staged = staged.withColumns(
        {"linreg": m + b * (n - 1) / 2, "intercept": m - b * (n - 1) / 2, "tsf": m + b * (n + 1) / 2}
    )
    return staged.withColumn("fosc", 100 * safe_div(a - lag(F.col("tsf")), a)).drop("_sma")


def golden_cross(df: DataFrame, column: str = "adj_close", fast_n: int = 50, slow_n: int = 200) -> DataFrame:
    """Bars where the fast mean crosses the slow one; adds fast, slow, direction."""
    staged = with_long_means(df, column, {"fast": fast_n, "slow": slow_n})
    d = F.col("fast") - F.col("slow")
    staged = staged.withColumn("_d", d).withColumn("_pd", lag(F.col("_d")))
    cross = ((F.col("_d") > 0) & (F.col("_pd") < 0)) | ((F.col("_d") < 0) & (F.col("_pd") > 0))
    return (
        staged.filter(cross)
        .withColumn("direction", F.when(F.col("_d") > 0, F.lit("up")).otherwise(F.lit("down")))
        .drop("_d", "_pd")
    )
