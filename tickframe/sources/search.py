"""Search and ISIN-suggestion responses: news, the ISIN directory and each
symbol's ISIN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.sources.payloads import latest, ok_responses, present, unwrap, vget

#: International Securities Identification Number: country, nine alphanumerics, check digit.
ISIN_PATTERN = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]$"


def query_text(request: F.Column) -> F.Column:
    """The ``q=`` value of a search request."""
    return F.regexp_extract(request, r"(?:^|&)q=([^&]*)", 1)


def news(responses: DataFrame) -> DataFrame:
    """Distinct headlines of each symbol's latest ok search for that symbol; a
    repeated title keeps the link of its last occurrence."""
    ok = ok_responses(responses, "search").filter(query_text(F.col("request")) == F.col("symbol"))
    current = latest(ok)
    items = current.select("symbol", F.posexplode(vget(F.col("doc"), "$.news", "array<variant>")))
    typed = items.select(
        "symbol", "pos",
        unwrap(F.col("col"), "$.title", "string").alias("title"),
        unwrap(F.col("col"), "$.link", "string").alias("link"),
    ).filter(F.col("title").isNotNull())
    return typed.groupBy("symbol", "title").agg(F.max_by("link", "pos").alias("link"))


def isin_directory(responses: DataFrame) -> DataFrame:
    """ISIN -> first quote (symbol, names, type, exchange) of its latest ok search."""
    ok = ok_responses(responses, "search").withColumn("isin", query_text(F.col("request"))).filter(
        F.col("isin").rlike(ISIN_PATTERN)
    )
    current = latest(ok, ("isin",))
    first = vget(F.col("doc"), "$.quotes[0]")
    return current.filter(present(first)).select(
        "isin",
        unwrap(first, "$.symbol", "string").alias("symbol"),
        unwrap(first, "$.shortname", "string").alias("short_name"),
        unwrap(first, "$.longname", "string").alias("long_name"),
        unwrap(first, "$.quoteType", "string").alias("type"),
        unwrap(first, "$.exchDisp", "string").alias("exchange"),
    )


def symbol_isin(responses: DataFrame) -> DataFrame:
    """Each symbol's ISIN from the suggestion text of its latest ok isin
    response: the field after ``"<symbol>|``, else (if the text mentions the
    symbol in any case) after the first ``"|``; ``-`` otherwise, and always
    for symbols containing ``-`` or ``^``."""
    current = latest(ok_responses(responses, "isin"))
    body, sym = F.col("body"), F.col("symbol")
    pos_exact = F.expr("instr(body, concat('\"', symbol, '|'))")
    after_exact = F.expr("substr(body, instr(body, concat('\"', symbol, '|')) + length(symbol) + 2)")
    after_any = F.expr("substr(body, instr(body, '\"|') + 2)")
    mentions = F.expr("instr(lower(body), lower(symbol))") > 0
    has_any = F.instr(body, '"|') > 0

    def field(text: F.Column) -> F.Column:
        return F.regexp_extract(text, r'^([^|"]*)', 1)

    isin = (
        F.when(sym.contains("-") | sym.contains("^"), F.lit("-"))
        .when(pos_exact > 0, field(after_exact))
        .when(mentions & has_any, field(after_any))
        .otherwise(F.lit("-"))
    )
    return current.select("symbol", isin.alias("isin"))
