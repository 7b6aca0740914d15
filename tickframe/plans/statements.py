"""Statement jobs: long statements per catalogue, the wide view, labels and the tree layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import statements as st
from tickframe.operators import valuation
from tickframe.plans.history import market_cap
from tickframe.sources import tables


def _inputs(spark: SparkSession, base_dir: str):
    return tables.statement_facts(spark, base_dir), tables.statement_lines(spark, base_dir)


def income_statement(spark: SparkSession, base_dir: str, freq: str = "annual") -> DataFrame:
    return st.statement(*_inputs(spark, base_dir), "income", freq)


def balance_sheet(spark: SparkSession, base_dir: str, freq: str = "annual") -> DataFrame:
    return st.statement(*_inputs(spark, base_dir), "balance", freq)


def cash_flow_statement(spark: SparkSession, base_dir: str, freq: str = "annual") -> DataFrame:
    return st.statement(*_inputs(spark, base_dir), "cashflow", freq)


def statement_wide(spark: SparkSession, base_dir: str, statement: str = "income", freq: str = "annual") -> DataFrame:
    return st.statement_wide(st.statement(*_inputs(spark, base_dir), statement, freq))


def metric_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.metric_labels(tables.statement_lines(spark, base_dir))


def statement_layout(spark: SparkSession, base_dir: str, statement: str = "income") -> DataFrame:
    return st.statement_layout(*_inputs(spark, base_dir), statement)


def valuation_ratios(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Companies compared by valuation and profitability, in the currency of their statements."""
    return valuation.valuation_ratios(tables.statement_facts(spark, base_dir), market_cap(spark, base_dir, as_of), tables.instruments(spark, base_dir))
