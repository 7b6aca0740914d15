"""Timeseries responses: share counts and financial statement facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import epoch_ts
from tickframe.sources.payloads import latest, ok_responses, unwrap, vget

FACT_FIELD = r"^(annual|quarterly|trailing)([A-Z].*)$"


def _items(responses: DataFrame) -> DataFrame:
    """One row per item of ``timeseries.result`` of every ok response."""
    return ok_responses(responses, "timeseries").select(
        "response_id",
        "symbol",
        "fetched_at",
        F.explode(vget(F.col("doc"), "$.timeseries.result", "array<variant>")).alias("item"),
    )


def share_counts(responses: DataFrame, start=None, end=None) -> DataFrame:
    """Share counts with ``start <= ts < end`` (default: the 548 days before
    2024-12-31), NULL items dropped, the latest fetch winning per (symbol, ts)."""
    end = end or dt.datetime(2024, 12, 31)
    start = start or end - dt.timedelta(days=548)
    if start >= end:
        return _items(responses).limit(0).select(
            "symbol", F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("bigint").alias("shares")
        )
    item = F.col("item")
    rows = _items(responses).select(
        "response_id", "symbol", "fetched_at",
        vget(item, "$.timestamp", "array<bigint>").alias("_ts"),
        vget(item, "$.shares_out", "array<variant>").alias("_shares"),
    ).filter(F.col("_shares").isNotNull())
    zipped = rows.select("response_id", "symbol", "fetched_at", F.posexplode("_ts").alias("_pos", "_epoch"), "_shares")
    typed = zipped.select(
        "response_id", "symbol", "fetched_at", "_pos",
        epoch_ts(F.col("_epoch")).alias("ts"),
        unwrap(F.try_element_at("_shares", F.col("_pos") + 1), "$", "bigint").alias("shares"),
    ).filter(
        F.col("ts").isNotNull() & F.col("shares").isNotNull()
        & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end))
    )
    return latest(typed, ("symbol", "ts"), "_pos").select("symbol", "ts", "shares")


def statement_facts(responses: DataFrame) -> DataFrame:
    """Long facts (symbol, freq, metric, as_of, value) from fields named
    ``annual<Metric>``, ``quarterly<Metric>`` or ``trailing<Metric>``; the
    latest fetch wins per key."""
    fields = _items(responses).select(
        "response_id", "symbol", "fetched_at",
        F.explode(vget(F.col("item"), "$", "map<string,variant>")).alias("field", "values"),
    ).filter(F.col("field").rlike(FACT_FIELD))
    points = fields.select(
        "response_id", "symbol", "fetched_at",
        F.regexp_extract("field", FACT_FIELD, 1).alias("freq"),
        F.regexp_extract("field", FACT_FIELD, 2).alias("metric"),
        F.explode(vget(F.col("values"), "$", "array<variant>")).alias("p"),
    ).filter(F.col("p").isNotNull() & ~F.is_variant_null(F.col("p")))
    typed = points.select(
        "response_id", "symbol", "fetched_at", "freq", "metric",
        vget(F.col("p"), "$.asOfDate", "string").try_cast("date").alias("as_of"),
        vget(F.col("p"), "$.reportedValue.raw", "double").alias("value"),
    ).filter(F.col("as_of").isNotNull())
    return latest(typed, ("symbol", "freq", "metric", "as_of")).select("symbol", "freq", "metric", "as_of", "value")


def trailing_peg_ratio(facts: DataFrame, as_of=None) -> DataFrame:
    """Latest non-NULL trailing PEG ratio with ``as_of`` in the six months up to the date."""
    as_of = as_of or dt.date(2024, 12, 31)
    d = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
    peg = facts.filter(
        (F.col("freq") == "trailing") & (F.col("metric") == "PegRatio") & F.col("value").isNotNull()
        & (F.col("as_of") >= F.add_months(d, -6)) & (F.col("as_of") <= d)
    )
    best = peg.groupBy("symbol").agg(F.max_by(F.struct("as_of", "value"), "as_of").alias("b"))
    return best.select("symbol", F.col("b.as_of").alias("as_of"), F.col("b.value").alias("peg_ratio"))
