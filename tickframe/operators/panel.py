"""Multi-symbol requests and panels: symbol resolution, failure reports,
wide panels and calendar realignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.sources.payloads import classify, latest
from tickframe.sources.search import ISIN_PATTERN


def request_tokens(spark: SparkSession, text) -> DataFrame:
    """Tokens of a free-text symbol list (commas and/or white space), trimmed,
    upper-cased, in text order.  ``text`` is a string or a DataFrame with a
    ``text`` column (rows are taken in ``line`` order when present)."""
    if isinstance(text, str):
        text = spark.createDataFrame([(0, text)], "line bigint, text string")
    elif "line" not in text.columns:
        text = text.withColumn("line", F.lit(0).cast("bigint"))
    tokens = text.select("line", F.posexplode(F.split(F.col("text"), r"[,\s]+")).alias("pos", "token"))
    return tokens.select(
        "line", "pos", F.upper(F.trim("token")).alias("token")
    ).filter(F.col("token") != "")


def resolve_symbols(tokens: DataFrame, isin_dir: DataFrame) -> DataFrame:
    """Distinct upper-case symbols; ISIN tokens map through the ISIN directory
    (dropped when unknown).  ``source`` is the first token that produced the symbol."""
    is_isin = F.col("token").rlike(ISIN_PATTERN)
    mapped = tokens.join(
        isin_dir.select(F.col("isin").alias("token"), F.upper("symbol").alias("_mapped")), "token", "left"
    )
    resolved = mapped.select(
        "line", "pos", "token", F.when(is_isin, F.col("_mapped")).otherwise(F.col("token")).alias("symbol")
    ).filter(F.col("symbol").isNotNull())
    return resolved.groupBy("symbol").agg(F.min_by("token", F.struct("line", "pos")).alias("source"))


def fetch_error_report(requested: DataFrame, responses: DataFrame, endpoint: str = "chart") -> DataFrame:
    """Failed requested symbols grouped by message: 'no data' when a symbol has
    no response for the endpoint, else the error text (or status) of its
    latest response when that is not ok."""
    wanted = requested.select(F.upper(F.trim("symbol")).alias("symbol")).filter(F.col("symbol") != "").distinct()
    statuses = classify(responses.filter(F.col("endpoint") == endpoint)).select(
        "symbol", "fetched_at", "response_id", "status", "error_text"
    )
    current = latest(statuses)
    joined = wanted.join(current, "symbol", "left")
    message = F.when(F.col("status").isNull(), F.lit("no data")).when(
        F.col("status") != "ok", F.coalesce(F.col("error_text"), F.col("status"))
    )
    failed = joined.withColumn("message", message).filter(F.col("message").isNotNull())
    return failed.groupBy("message").agg(
        F.sort_array(F.collect_set("symbol")).alias("symbols"), F.countDistinct("symbol").alias("n_symbols")
    )


def panel_wide(bars: DataFrame, symbols=None, fields=("close", "volume"), time_col: str = "session_date") -> DataFrame:
    """One row per time, one column per symbol and field (``<symbol>_<field>``).

    ``symbols`` fixes the columns; by default every symbol present is used
    (their names are fetched once, since a pivot needs its columns up front).
    """
    if symbols is None:
        symbols = [r[0] for r in bars.select("symbol").distinct().orderBy("symbol").collect()]
    symbols = list(symbols)
    wide = bars.groupBy(time_col).pivot("symbol", symbols).agg(*[F.max_by(f, "ts").alias(f) for f in fields])
    if len(fields) == 1:
        return wide.select(time_col, *[F.col(f"`{s}`").alias(f"{s}_{fields[0]}") for s in symbols])
    return wide.select(time_col, *[F.col(f"`{s}_{f}`") for s in symbols for f in fields])


def realign_calendar(dated_bars: DataFrame) -> DataFrame:
    """Every symbol on the calendar of the symbol with the most session dates
    (ties to the smallest symbol); a symbol's bar on a date is its latest one."""
    w = Window.partitionBy("symbol", "session_date").orderBy(F.col("ts").desc())
    daily = dated_bars.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "symbol", "session_date", "close", "volume"
    )
    counts = daily.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    reference = counts.orderBy(F.col("_n").desc(), F.col("symbol").asc()).limit(1).select(F.col("symbol").alias("_ref"))
    # The reference calendar holds one date per trading day, so it is bounded
    # by the calendar, not by the data; it is computed once as a scalar
    # subquery and expanded beside every symbol.
    calendar = daily.join(F.broadcast(reference), F.col("symbol") == F.col("_ref")).agg(
        F.collect_list("session_date").alias("_dates")
    )
    grid = counts.select("symbol", F.explode(calendar.scalar()).alias("session_date"))
    return grid.join(daily, ["symbol", "session_date"], "left").select("symbol", "session_date", "close", "volume")
