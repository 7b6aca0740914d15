"""Readers for the landed market-data tables.

Every reader takes the folder that holds the tables and returns a lazily
scanned DataFrame; callers select columns and filter, and Catalyst pushes both
into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "vendor_responses",
    "daily_bars",
    "trade_ticks",
    "corporate_actions",
    "instruments",
    "trading_sessions",
    "share_counts",
    "statement_lines",
    "statement_facts",
    "option_contracts",
    "hourly_bars",
    "intraday_responses",
)


def table_file(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_file(base_dir, name))


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_bars")


def trade_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_ticks")


def corporate_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "corporate_actions")


def instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "instruments")


def trading_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trading_sessions")


def share_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "share_counts")


def statement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statement_lines")


def statement_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statement_facts")


def option_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "option_contracts")


def hourly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hourly_bars")


def intraday_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "intraday_responses")


def vendor_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vendor_responses")
