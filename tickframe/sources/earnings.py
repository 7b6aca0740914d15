"""Earnings pages: the first HTML table becomes dated EPS rows.

The page is parsed with regular expressions inside the JVM (no HTML parser is
needed for one table of plain cells): rows, then cells, then tags stripped.
Columns are located by their header text, so column order may vary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.sources.payloads import latest, ok_responses

#: Header texts of the columns read from the table.
HEADERS = {"date": "Earnings Date", "estimate": "EPS Estimate", "reported": "Reported EPS", "surprise": "Surprise(%)"}
#: Zone in which the page prints its dates.
PAGE_TZ = "America/New_York"
MAX_ROWS = 100


def _cells(row: F.Column) -> F.Column:
    cells = F.regexp_extract_all(row, F.lit(r"(?is)<t[hd][^>]*>(.*?)</t[hd]>"), 1)
    return F.transform(cells, lambda c: F.trim(F.regexp_replace(c, r"<[^>]*>", "")))


def earnings_dates(responses: DataFrame, limit: int = 12) -> DataFrame:
    """The ``limit`` (at most 100) latest-dated rows per symbol from its latest ok page."""
    limit = max(0, min(int(limit), MAX_ROWS))
    pages = latest(ok_responses(responses, "earnings"))
    table = F.regexp_extract(F.col("body"), r"(?is)<table.*?</table>", 0)
    rows = pages.select("symbol", F.regexp_extract_all(table, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1).alias("rows"))
    rows = rows.filter(F.size("rows") > 0).select(
        "symbol", _cells(F.col("rows")[0]).alias("header"), F.posexplode("rows").alias("i", "row")
    ).filter(F.col("i") > 0)

    def cell(key: str) -> F.Column:
        idx = F.array_position(F.col("header"), HEADERS[key])
        return F.when(idx > 0, F.try_element_at(_cells(F.col("row")), idx.cast("int")))

    stamp = F.regexp_extract(cell("date"), r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})", 1)
    # Read as UTC first, so that the session's zone has no part in it.
    local = F.try_to_timestamp(F.when(stamp != "", F.concat(stamp, F.lit(" +0000"))), F.lit("yyyy-MM-dd HH:mm:ss Z"))

    typed = rows.select(
        "symbol",
        F.to_utc_timestamp(local, PAGE_TZ).alias("earnings_date"),
        cell("estimate").alias("_estimate"),
        cell("reported").alias("_reported"),
        cell("surprise").alias("_surprise"),
    ).filter(F.col("earnings_date").isNotNull())
    parsed = typed.select(
        "symbol", "earnings_date",
        F.expr("try_cast(_estimate as double)").alias("eps_estimate"),
        F.expr("try_cast(_reported as double)").alias("reported_eps"),
        (F.expr("try_cast(_surprise as double)") * 0.01).alias("surprise"),
    )
    w = Window.partitionBy("symbol").orderBy(F.col("earnings_date").desc())
    return parsed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit).drop("_r")
