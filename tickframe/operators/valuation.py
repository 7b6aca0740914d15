"""Valuation and profitability ratios from statement facts and market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.columns import safe_div
from tickframe.operators.statements import current_facts

#: Figure -> (reporting frequency, metric); the newest reported one counts.
FIGURES = {
    "revenue": ("trailing", "TotalRevenue"),
    "net_income": ("trailing", "NetIncome"),
    "free_cash_flow": ("trailing", "FreeCashFlow"),
    "equity": ("quarterly", "StockholdersEquity"),
}


def valuation_ratios(facts: DataFrame, caps: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row for each symbol with statement facts: its newest figures, its market
    capitalisation in the statements' currency, and their ratios.

    Listings in pence (GBp) are brought to statements in pounds; any other difference
    of currencies, or an unknown one, leaves the capitalisation NULL. A missing figure
    or a zero divisor gives NULL; negative ratios stay.
    """
    known = current_facts(facts).filter(F.col("value").isNotNull())
    wanted = {name: (F.col("freq") == freq) & (F.col("metric") == metric) for name, (freq, metric) in FIGURES.items()}
    figures = known.groupBy("symbol").agg(*[F.max_by(F.when(w, F.col("value")), F.when(w, F.col("as_of"))).alias(n) for n, w in wanted.items()])
    reported = facts.groupBy("symbol").agg(F.max_by("currency", F.struct("fetched_at", "currency")).alias("reported_in"))
    rows = (
        reported.join(figures, "symbol", "left")
        .join(caps.select("symbol", F.col("market_cap").alias("listed_cap")), "symbol", "left")
        .join(instruments.select("symbol", F.col("currency").alias("listed_in")), "symbol", "left")
    )
    listed, pence = F.col("listed_cap"), (F.col("listed_in") == "GBp") & (F.col("reported_in") == "GBP")
    rows = rows.withColumn("market_cap", F.when(pence, listed / 100).when(F.col("listed_in") == F.col("reported_in"), listed))
    cap, revenue, income, cash, equity = (F.col(c) for c in ("market_cap", *FIGURES))
    return rows.select(
        "symbol", "market_cap", *FIGURES,
        safe_div(cap, income).alias("price_earnings"),
        safe_div(cap, revenue).alias("price_sales"),
        safe_div(cash, cap).alias("free_cash_flow_yield"),
        safe_div(income, revenue).alias("net_margin"),
        safe_div(income, equity).alias("return_on_equity"),
    )
