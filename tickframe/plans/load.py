"""The nightly load: all landed responses into typed tables that change together.

Each load writes a complete set of tables into one of two folders, the one that is
not in use, and then notes in a small log that this folder is now the current one.
A load that stops midway has no entry there, so readers keep the tables before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.payloads import written
from tickframe.session import table_path
from tickframe.sources import chart, earnings, options, payloads, search, summary, switches, tables, timeseries

LOG = "load bigint, folder string"


def typed_tables(responses: DataFrame) -> dict[str, DataFrame]:
    """Every table that classified ``responses`` give, by name; failed responses are one of them."""
    summaries = summary.current_summaries(responses)
    return {
        "chart_bars": chart.chart_bars(responses),
        "chart_actions": chart.chart_actions(responses),
        "instrument_metadata": chart.instrument_metadata(responses),
        "trading_periods": chart.trading_periods(responses),
        "share_count": timeseries.share_counts(responses),
        "statement_facts": timeseries.statement_facts(responses),
        "option_expirations": options.option_expirations(responses),
        "option_chain": options.option_chain(responses),
        "earnings_dates": earnings.earnings_dates(responses),
        "news": search.news(responses),
        "isin_directory": search.isin_directory(responses),
        "company_info": summary.company_info(summaries),
        "calendar": summary.calendar(summaries),
        "recommendation_trend": summary.recommendation_trend(summaries),
        "upgrades_downgrades": summary.upgrades_downgrades(summaries),
        "major_holders": summary.major_holders(summaries),
        "institutional_holders": summary.institutional_holders(summaries),
        "fund_holders": summary.fund_holders(summaries),
        "insider_transactions": summary.insider_transactions(summaries),
        "insider_roster": summary.insider_roster(summaries),
        "insider_purchases": summary.insider_purchases(summaries),
        "rejected_responses": responses.filter("status <> 'ok'").select(*payloads.STATUS_COLS),
    }


def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and folder of the latest complete load; 0 and none before the first."""
    last = switches.entries(spark, f"{root}/log", LOG).agg(F.max(F.struct("load", "folder"))).first()[0]
    return (last["load"], last["folder"]) if last else (0, None)


def loaded(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of the latest complete load; ``received`` tells how many rows each one has."""
    root = table_path(spark, "vendor_load", base_dir)
    return spark.read.parquet(f"{root}/{_latest(spark, root)[1]}/{name}")


def vendor_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all vendor responses and report the rows and symbols of every table.

    Responses are classified and parsed once; every parser reads that table, and only
    the partition of its endpoint. Running the load again over the same responses
    gives the same tables. Read them with :func:`loaded`.
    """
    parsed = payloads.classify(tables.vendor_responses(spark, base_dir))
    text = F.when(F.col("endpoint").isin(*payloads.TEXT_ENDPOINTS), F.col("body"))  # other bodies live on in ``doc``
    parsed = written(spark, parsed.withColumn("body", text), "vendor_parsed", base_dir, "endpoint")

    root = table_path(spark, "vendor_load", base_dir)
    load, current = _latest(spark, root)
    folder = "b" if current == "a" else "a"
    names, symbols = [], []
    for name, table in typed_tables(parsed).items():
        path = f"{root}/{folder}/{name}"
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        names.append((name,))
        symbols.append(spark.read.schema(table.schema).parquet(path).select(F.lit(name).alias("table_name"), "symbol"))
    rows = symbols[0]
    for more in symbols[1:]:
        rows = rows.unionByName(more)
    counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("symbol").alias("symbols"))
    received = spark.createDataFrame(names, "table_name string").join(counts, "table_name", "left").fillna(0)
    received.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{root}/{folder}/received")
    switches.add(spark, f"{root}/log", LOG, [(load + 1, folder)])
    return loaded(spark, base_dir, "received")
