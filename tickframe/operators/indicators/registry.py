"""Every indicator family by name, with its parameters and output columns, so
that any set of them runs over the bars in one pass.

A request is a list of ``(family, {param: value})`` pairs.  Sliding-frame
families become window expressions on the bars; recurrence families are
merged into one plan and run in a single scan.  All windows share the
``symbol`` partitioning and ``ts`` order of the bars, so the whole panel costs
one exchange of the deduplicated bars however many indicators it holds.

Output columns are named ``<output>_<params>``: the family's output name
followed by its numeric parameters in declaration order (``rsi_14``,
``lower_20_1``, ``macd_12_26_9_29``); a price column other than ``adj_close``
is appended as a word (``sma_20_close``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any, Callable, Sequence

from pyspark.sql import DataFrame

from tickframe.operators.indicators import frames

DEFAULT_COLUMN = "adj_close"


@dataclass(frozen=True)
class Family:
    """``kind`` is ``frame`` (a DataFrame transform) or ``scan`` (a plan
    builder taking ``prefix`` and ``tag``); ``params`` lists (name, default)."""

    kind: str
    build: Callable[..., Any]
    params: tuple[tuple[str, Any], ...]
    outputs: tuple[str, ...]

    def resolve(self, given: dict[str, Any] | None) -> dict[str, Any]:
        given = dict(given or {})
        known = {name for name, _ in self.params}
        unknown = set(given) - known
        if unknown:
            raise ValueError(f"unknown parameters {sorted(unknown)}; expected some of {sorted(known)}")
        return {name: given.get(name, default) for name, default in self.params}

    def column_name(self, output: str, values: dict[str, Any]) -> str:
        parts = [output]
        for name, _ in self.params:
            if name == "column":
                continue
            parts.append(_fmt(values[name]))
        if values.get("column", DEFAULT_COLUMN) != DEFAULT_COLUMN:
            parts.append(str(values["column"]))
        return "_".join(parts)


def _fmt(v: Any) -> str:
    if isinstance(v, float) and v.is_integer():
        v = int(v)
    return str(v).replace(".", "p").replace("-", "m")


COL = ("column", DEFAULT_COLUMN)

#: Indicator families by the name of their job.
FAMILIES: dict[str, Family] = {
    "price_transforms": Family(
        "frame", frames.price_transforms, (),
        ("avg_price", "median_price", "typical_price", "weighted_close", "wc_price", "bop", "market_facilitation"),
    ),
    "momentum_roc": Family("frame", frames.momentum, (COL, ("mom_n", 5), ("roc_n", 20)), ("mom", "roc", "rocr")),
    "rolling_statistics": Family(
        "frame", frames.rolling_statistics, (COL, ("n", 20)), ("sum", "min", "max", "var", "stddev", "stderr", "md")
    ),
    "moving_averages": Family(
        "frame", frames.moving_averages, (COL, ("n", 20), ("short_n", 5)),
        ("moving_avg", "avg_volume", "sma", "wma", "trima", "hma", "vwma"),
    ),
    "bollinger_bands": Family("frame", frames.bollinger_bands, (COL, ("n", 20), ("k", 1.0)), ("lower", "middle", "upper")),
    "volume_accumulation": Family("frame", frames.volume_accumulation, (), ("ad", "obv", "wad", "nvi", "pvi")),
    "oscillators_sliding": Family(
        "frame", frames.oscillators, (COL, ("n", 20)), ("ao", "dpo", "qstick", "cmo", "cci", "willr")
    ),
    "money_flow_index": Family("frame", frames.money_flow_index, (("n", 20),), ("mfi",)),
    "aroon": Family("frame", frames.aroon, (("n", 20),), ("aroon_down", "aroon_up", "aroon_osc")),
    "ultimate_oscillator": Family("frame", frames.ultimate_oscillator, (("s", 5), ("m", 12), ("l", 26)), ("ultosc",)),
    "volatility_measures": Family(
        "frame", frames.volatility_measures, (COL, ("n", 20), ("vs", 5), ("vl", 20)), ("vhf", "volatility", "vosc")
    ),
    "linear_regression": Family(
        "frame", frames.linear_regression, (COL, ("n", 20)), ("slope", "linreg", "intercept", "tsf", "fosc")
    ),
}


@dataclass(frozen=True)
class Indicator:
    """One named indicator: the family that computes it, the family outputs it
    returns, and its own parameters as (keyword, family parameter)."""

    family: str
    outputs: tuple[str, ...]
    params: tuple[tuple[str, str], ...] = ()


def _ind(family: str, outputs, **params: str) -> Indicator:
    outputs = (outputs,) if isinstance(outputs, str) else tuple(outputs)
    return Indicator(family, outputs, tuple(params.items()))


#: Every indicator by name, with the keyword arguments it takes (``column``,
#: ``window``, ``short_window``, ``medium_window``, ``long_window``, ``stddev``,
#: ``signal_window``, ``alpha``, ``acceleration_factor_step``,
#: ``acceleration_factor_maximum``) mapped to its family's parameters.
INDICATORS: dict[str, Indicator] = {
    "avg_price": _ind("price_transforms", "avg_price"),
    "median_price": _ind("price_transforms", "median_price"),
    "typical_price": _ind("price_transforms", "typical_price"),
    "weighted_close_price": _ind("price_transforms", "weighted_close"),
    "wcprice": _ind("price_transforms", "wc_price"),
    "bop": _ind("price_transforms", "bop"),
    "marketfi": _ind("price_transforms", "market_facilitation"),
    "mom": _ind("momentum_roc", "mom", column="column", window="mom_n"),
    "roc": _ind("momentum_roc", "roc", column="column", window="roc_n"),
    "rocr": _ind("momentum_roc", "rocr", column="column", window="roc_n"),
    "ad": _ind("volume_accumulation", "ad"),
    "obv": _ind("volume_accumulation", "obv"),
    "wad": _ind("volume_accumulation", "wad"),
    "nvi": _ind("volume_accumulation", "nvi"),
    "pvi": _ind("volume_accumulation", "pvi"),
    "moving_avgs": _ind("moving_averages", "moving_avg", window="n"),
    "avg_daily_trading_volume": _ind("moving_averages", "avg_volume", window="n"),
    "sma": _ind("moving_averages", "sma", column="column", window="n"),
    "sum": _ind("rolling_statistics", "sum", column="column", window="n"),
    "min": _ind("rolling_statistics", "min", column="column", window="n"),
    "max": _ind("rolling_statistics", "max", column="column", window="n"),
    "var": _ind("rolling_statistics", "var", column="column", window="n"),
    "stddev": _ind("rolling_statistics", "stddev", column="column", window="n"),
    "stderr": _ind("rolling_statistics", "stderr", column="column", window="n"),
    "md": _ind("rolling_statistics", "md", column="column", window="n"),
    "wma": _ind("moving_averages", "wma", column="column", window="short_n"),
    "trima": _ind("moving_averages", "trima", column="column", window="n"),
    "hma": _ind("moving_averages", "hma", column="column", window="short_n"),
    "vol_weighted_moving_avg": _ind("moving_averages", "vwma", window="n"),
    "bbands": _ind("bollinger_bands", ("lower", "middle", "upper"), column="column", window="n", stddev="k"),
    "ao": _ind("oscillators_sliding", "ao"),
    "dpo": _ind("oscillators_sliding", "dpo", column="column", window="n"),
    "qstick": _ind("oscillators_sliding", "qstick", window="n"),
    "cmo": _ind("oscillators_sliding", "cmo", column="column", window="n"),
    "cci": _ind("oscillators_sliding", "cci", window="n"),
    "willr": _ind("oscillators_sliding", "willr", window="n"),
    "mfi": _ind("money_flow_index", "mfi", window="n"),
    "aroon": _ind("aroon", ("aroon_down", "aroon_up"), window="n"),
    "aroonosc": _ind("aroon", "aroon_osc", window="n"),
    "ultosc": _ind("ultimate_oscillator", "ultosc", short_window="s", medium_window="m", long_window="l"),
    "vhf": _ind("volatility_measures", "vhf", column="column", window="n"),
    "volatility": _ind("volatility_measures", "volatility", column="column", window="n"),
    "vosc": _ind("volatility_measures", "vosc", short_window="vs", long_window="vl"),
    "linregslope": _ind("linear_regression", "slope", column="column", window="n"),
    "linreg": _ind("linear_regression", "linreg", column="column", window="n"),
    "linregintercept": _ind("linear_regression", "intercept", column="column", window="n"),
    "tsf": _ind("linear_regression", "tsf", column="column", window="n"),
    "fosc": _ind("linear_regression", "fosc", window="n"),
}

#: Other names under which indicators are known.
ALIASES = {
    "avgprice": "avg_price",
    "medprice": "median_price",
    "typprice": "typical_price",
    "momentum": "mom",
    "true_range": "tr",
    "vwma": "vol_weighted_moving_avg",
    "avg_true_range": "atr",
    "normalized_avg_true_range": "natr",
    "avg_dir_index": "adx",
    "avg_dir_movement_rating": "adxr",
}
