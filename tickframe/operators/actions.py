"""Corporate actions: normalisation and attachment to bars.

An action belongs to the symbol's first bar whose local session date is on or
after the action's local ex-date.  Spark has no as-of join, so bars and actions
are unioned, ordered per symbol by date (actions before bars on the same date),
and every row is labelled with the number of bars before it.  An action and
the bar it belongs to then share that label, and one aggregate per
``(symbol, label)`` folds the actions into the bar.  Both steps reuse the
symbol partitioning of the bars: no extra shuffle of the bars is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import local_date, nan_to_null, safe_div
from tickframe.operators.bars import by_symbol, with_timezone

ACTION_COLS = ("dividends", "capital_gains", "stock_splits")


def normalise_kind(kind: F.Column) -> F.Column:
    """Merge the vendor's spellings into ``dividend``, ``capital_gain`` or ``split``."""
    k = F.regexp_replace(F.lower(F.trim(kind)), r"[\s_]", "")
    return (
        F.when(k.startswith("dividend"), F.lit("dividend"))
        .when(k.startswith("capitalgain"), F.lit("capital_gain"))
        .when(k.startswith("split") | k.startswith("stocksplit"), F.lit("split"))
    )


def normalise_actions(actions: DataFrame) -> DataFrame:
    """One row per ``(symbol, ex_ts, kind)``: the latest fetch, with ``value``
    the cash amount or the split ratio ``numerator / denominator``."""
    typed = actions.select(
        "symbol",
        "ex_ts",
        normalise_kind(F.col("kind")).alias("kind"),
        nan_to_null("amount").alias("amount"),
        nan_to_null("numerator").alias("numerator"),
        nan_to_null("denominator").alias("denominator"),
        "fetched_at",
    ).filter(F.col("kind").isNotNull())
    # An aggregate, combined in each task before the shuffle, so repeated
    # announcements of one event never gather in one task.
    rank = F.struct("fetched_at", "amount", "numerator")
    latest = typed.groupBy("symbol", "ex_ts", "kind").agg(
        F.max_by(F.struct("amount", "numerator", "denominator"), rank).alias("_a")
    ).select("symbol", "ex_ts", "kind", "_a.amount", "_a.numerator", "_a.denominator")
    value = F.when(F.col("kind") == "split", safe_div(F.col("numerator"), F.col("denominator"))).otherwise(
        F.col("amount")
    )
    return latest.select("symbol", F.col("ex_ts").alias("ts"), "kind", value.alias("value"))


def attach_actions(bars: DataFrame, actions: DataFrame, instruments: DataFrame, before: DataFrame | None = None, end=None, tasks: int | None = None) -> DataFrame:
    """Adds ``dividends``, ``capital_gains`` (summed amounts) and ``stock_splits``
    (product of ratios) to every bar, 0.0 where none.

    ``bars`` must carry ``session_date``; ``actions`` is the output of
    :func:`normalise_actions`.  Actions after a symbol's last bar are dropped, and
    those from the date ``end`` on.  If ``bars`` start later than the symbols'
    histories, ``before`` holds each symbol's last ``session_date`` before them:
    actions up to it belong to earlier bars, while later ones, such as a weekend's,
    go to the first bar given.  ``tasks`` is how many tasks the symbols are dealt to.
    """
    events = with_timezone(actions, instruments).select("symbol", local_date("ts", "tz").alias("_date"), "kind", "value")
    if before is not None:
        last = before.select("symbol", F.col("session_date").alias("_last"))
        events = events.join(last, "symbol", "left").filter(F.col("_last").isNull() | (F.col("_date") > F.col("_last"))).drop("_last")
    if end is not None:
        events = events.filter(F.col("_date") < F.lit(end))
    bars = bars.drop("tz").withColumn("_date", F.col("session_date"))
    return fold_events(bars, events, "_date", "_is_bar", "ts", tasks=tasks)


def fold_events(bars: DataFrame, events: DataFrame, *order: str | F.Column, tasks: int | None = None) -> DataFrame:
    """Fold every event ``(symbol, kind, value)`` into the symbol's next bar.

    ``order`` says which bar is next; it starts with the name of a column that both
    tables have and that is dropped.  ``_is_bar`` in it (1 for bars, 0 for events)
    settles ties.  Events after a symbol's last bar are dropped.
    """
    at = order[0]
    bar_cols = [c for c in bars.columns if c not in ("symbol", at)]
    value = {"_div": "dividend", "_cg": "capital_gain", "_split": "split"}
    marked_bars = bars.withColumns({"_is_bar": F.lit(1), **{c: F.lit(None).cast("double") for c in value}})
    marked_events = events.select(
        "symbol", at, *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in bar_cols], F.lit(0).alias("_is_bar"),
        *[F.when(F.col("kind") == kind, F.col("value")).alias(c) for c, kind in value.items()],
    )
    unioned = by_symbol(marked_bars.unionByName(marked_events), tasks)
    order = Window.partitionBy("symbol").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    labelled = unioned.withColumn("_k", F.coalesce(F.sum("_is_bar").over(order), F.lit(0)))
    folded = labelled.groupBy("symbol", "_k").agg(
        F.max("_is_bar").alias("_has_bar"),
        *[F.max_by(F.col(c), F.col("_is_bar")).alias(c) for c in bar_cols],
        F.coalesce(F.sum("_div"), F.lit(0.0)).alias("dividends"),
        F.coalesce(F.sum("_cg"), F.lit(0.0)).alias("capital_gains"),
        F.coalesce(F.product("_split"), F.lit(0.0)).alias("stock_splits"),
    )
    return folded.filter(F.col("_has_bar") == 1).select("symbol", *bar_cols, *ACTION_COLS)
