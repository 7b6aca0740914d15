"""Financial statements from long facts and the fixed line catalogue.

The catalogue (``statement_lines``) is a fixed table of a few hundred lines
that does not grow with the data, so it is folded into one array value (a
scalar subquery evaluated once) and expanded beside each period; every other
step is a keyed join or window on the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Periods before this date are not shown.
FIRST_PERIOD = dt.date(2016, 12, 31)
def current_facts(facts: DataFrame) -> DataFrame:
    """Per (symbol, freq, metric, as_of) the latest fetch; ties go to the
    greater value, NULL lowest.  An aggregate, so copies are combined in each
    task before the shuffle."""
    value = F.when(~F.isnan("value"), F.col("value"))
    return (
        facts.withColumn("value", value)
        .groupBy("symbol", "freq", "metric", "as_of")
        .agg(F.max_by("value", F.struct("fetched_at", "value")).alias("value"))
    )


def _catalogue_row(lines: DataFrame, statement: str) -> DataFrame:
    """The statement's lines as one array row (bounded by the catalogue size)."""
    return (
        lines.filter(F.col("statement") == statement)
        .select("line_no", "metric")
        .distinct()
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "metric"))).alias("_lines"))
    )


def statement(facts: DataFrame, lines: DataFrame, statement_name: str, freq: str = "annual") -> DataFrame:
    """Long statement: a row per symbol, period and catalogue line, reported or not."""
    current = current_facts(facts).filter((F.col("freq") == freq) & (F.col("as_of") > F.lit(FIRST_PERIOD)))
    periods = current.select("symbol", "as_of").distinct()
    grid = periods.select("symbol", "as_of", F.inline(_catalogue_row(lines, statement_name).scalar()))
    values = current.select("symbol", "as_of", "metric", "value")
    return grid.join(values, ["symbol", "as_of", "metric"], "left").select(
        "symbol", "as_of", F.col("line_no").cast("int").alias("line_no"), "metric", "value"
    )


def statement_wide(long: DataFrame) -> DataFrame:
    """One row per symbol and line, one column pair per period rank (newest
    first): ``period_<k>`` is the k-th newest period end of that symbol and
    ``value_<k>`` its value.  The number of columns is the largest period count
    of any symbol."""
    ranked = long.withColumn("_k", F.dense_rank().over(Window.partitionBy("symbol").orderBy(F.col("as_of").desc())))
    depth = ranked.agg(F.max("_k")).first()[0] or 0
    ranks = list(range(1, depth + 1))
    wide = ranked.groupBy("symbol", "line_no", "metric").pivot("_k", ranks).agg(
        F.first("as_of").alias("period"), F.first("value").alias("value")
    )
    cols = ["symbol", "line_no", "metric"]
    for k in ranks:
        cols += [F.col(f"{k}_period").alias(f"period_{k}"), F.col(f"{k}_value").alias(f"value_{k}")]
    return wide.select(*cols)


def metric_labels(lines: DataFrame) -> DataFrame:
    """A space before every run of capitals not at the start (digits count as
    lower case): ``TotalRevenue`` -> ``Total Revenue``, ``NetPPE`` -> ``Net PPE``."""
    metrics = lines.select("metric").distinct()
    return metrics.select("metric", F.regexp_replace("metric", r"(?<=[^A-Z])(?=[A-Z])", " ").alias("label"))


def title_labels(lines: DataFrame, sep: str = " ", acronyms=()) -> DataFrame:
    """Labels by words: the metric splits where a lower-case letter or digit
    meets a capital; words listed in ``acronyms`` are written in capitals,
    every other word is capitalised, and the words are joined by ``sep``:
    ``NetIncomeFromEbit`` with acronym ``EBIT`` -> ``Net Income From EBIT``."""
    wanted = [a.upper() for a in acronyms]
    words = F.split(F.col("metric"), r"(?<=[a-z0-9])(?=[A-Z])")
    known = F.array(*[F.lit(a) for a in wanted]) if wanted else F.array().cast("array<string>")
    styled = F.transform(
        words,
        lambda w: F.when(F.array_contains(known, F.upper(w)), F.upper(w)).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 20)))
        ),
    )
    return lines.select("metric").distinct().select("metric", F.array_join(styled, sep).alias("label"))


def sort_paths(lines: DataFrame, statement_name: str) -> DataFrame:
    """Each line's path of line numbers from its top ancestor down to itself.

    The catalogue is a fixed table of a few hundred lines, so it and the paths
    derived from it are broadcast: their size does not depend on the data."""
    cat = lines.filter(F.col("statement") == statement_name).select("line_no", "metric", "parent_metric", "depth").distinct()
    parents = cat.select(F.col("metric").alias("_pm"), F.col("line_no").alias("_pl"), F.col("parent_metric").alias("_pp"))
    paths = cat.select("metric", "depth", F.array("line_no").alias("path"), F.col("parent_metric").alias("_up"))
    levels = cat.agg(F.max("depth")).first()[0] or 0
    for _ in range(levels):
        paths = (
            paths.join(F.broadcast(parents), F.col("_up") == F.col("_pm"), "left")
            .withColumn("path", F.when(F.col("_pl").isNotNull(), F.concat(F.array("_pl"), "path")).otherwise(F.col("path")))
            .withColumn("_up", F.col("_pp"))
            .drop("_pm", "_pl", "_pp")
        )
    open_path = F.raise_error(F.concat(F.lit("statement line deeper than its stated depth: "), "metric")).cast("array<int>")
    return paths.select("metric", "depth", F.when(F.col("_up").isNull(), F.col("path")).otherwise(open_path).alias("path"))


def statement_layout(facts: DataFrame, lines: DataFrame, statement_name: str) -> DataFrame:
    """Annual facts of the statement in catalogue-tree order; a metric's newest
    annual row gives way to its trailing-twelve-month value where one exists."""
    paths = sort_paths(lines, statement_name)
    current = current_facts(facts).join(F.broadcast(paths.select("metric")), "metric", "left_semi")
    annual = current.filter(F.col("freq") == "annual")
    newest = Window.partitionBy("symbol", "metric").orderBy(F.col("as_of").desc())
    trailing = (
        current.filter(F.col("freq") == "trailing")
        .withColumn("_t", F.row_number().over(newest))
        .filter("_t = 1")
        .select("symbol", "metric", F.col("as_of").alias("_t_as_of"), F.col("value").alias("_t_value"))
    )
    ranked = annual.withColumn("_n", F.row_number().over(newest)).join(trailing, ["symbol", "metric"], "left")
    replace = (F.col("_n") == 1) & F.col("_t_as_of").isNotNull()
    rows = ranked.select(
        "symbol", "metric",
        F.when(replace, F.col("_t_as_of")).otherwise(F.col("as_of")).alias("as_of"),
        F.when(replace, F.col("_t_value")).otherwise(F.col("value")).alias("value"),
    ).join(F.broadcast(paths), "metric")
    order = Window.partitionBy("symbol").orderBy(F.col("path"), F.col("as_of").desc())
    return rows.withColumn("position", F.row_number().over(order)).select(
        "symbol", "metric", "as_of", F.col("depth").cast("int").alias("depth"),
        F.col("position").cast("int").alias("position"), "value",
    )
