"""Ingestion jobs: vendor responses -> typed tables.

Jobs whose output is a table other jobs build on (response status, bars,
actions, statement facts) write it under the shared table folder, replacing
any earlier run over the same input, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import table_path
from tickframe.sources import chart, earnings, options, payloads, search, summary, tables, timeseries


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.vendor_responses(spark, base_dir)


def written(spark: SparkSession, df: DataFrame, name: str, base_dir: str, partition: str | None = None, *scope: str) -> DataFrame:
    """``df`` written as table ``name`` of this input (and ``scope``), replacing an earlier one, and read back."""
    path = table_path(spark, name, base_dir, *scope)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def payload_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return written(spark, payloads.payload_status(_responses(spark, base_dir)), "response_status", base_dir, "endpoint")


def chart_bars_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return written(spark, chart.chart_bars(_responses(spark, base_dir)), "chart_bars", base_dir, "interval")


def chart_actions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return written(spark, chart.chart_actions(_responses(spark, base_dir)), "chart_actions", base_dir, "kind")


def instrument_metadata_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return chart.instrument_metadata(_responses(spark, base_dir))


def trading_periods_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return chart.trading_periods(_responses(spark, base_dir))


def share_count_ingest(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return timeseries.share_counts(_responses(spark, base_dir), start, end)


def statement_facts_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = timeseries.statement_facts(_responses(spark, base_dir))
    return written(spark, facts, "statement_facts", base_dir, "freq")


def trailing_peg_ratio(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    return timeseries.trailing_peg_ratio(timeseries.statement_facts(_responses(spark, base_dir)), as_of)


def option_expirations(spark: SparkSession, base_dir: str) -> DataFrame:
    return options.option_expirations(_responses(spark, base_dir))


def option_chain_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return options.option_chain(_responses(spark, base_dir))


def put_call_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return options.put_call_summary(tables.option_contracts(spark, base_dir))


def option_chain_by_expiry(spark: SparkSession, base_dir: str, expiry=None, tz: str = "UTC") -> DataFrame:
    """Calls and puts of one expiry for every symbol, beside the underlying's price."""
    return options.chain_by_expiry(tables.option_contracts(spark, base_dir), tables.instruments(spark, base_dir), expiry, tz)


def earnings_dates_ingest(spark: SparkSession, base_dir: str, limit: int = 12) -> DataFrame:
    return earnings.earnings_dates(_responses(spark, base_dir), limit)


def news_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.news(_responses(spark, base_dir))


def isin_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.isin_directory(_responses(spark, base_dir))


def symbol_isin_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.symbol_isin(_responses(spark, base_dir))


def _summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.current_summaries(_responses(spark, base_dir))


def company_info_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.company_info(_summaries(spark, base_dir))


def calendar_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.calendar(_summaries(spark, base_dir))


def recommendation_trend_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.recommendation_trend(_summaries(spark, base_dir))


def upgrades_downgrades_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.upgrades_downgrades(_summaries(spark, base_dir))


def major_holders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.major_holders(_summaries(spark, base_dir))


def institutional_holders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.institutional_holders(_summaries(spark, base_dir))


def fund_holders_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.fund_holders(_summaries(spark, base_dir))


def insider_transactions_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.insider_transactions(_summaries(spark, base_dir))


def insider_roster_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.insider_roster(_summaries(spark, base_dir))


def insider_purchases_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.insider_purchases(_summaries(spark, base_dir))
