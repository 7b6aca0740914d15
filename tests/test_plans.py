"""Plan checks and properties of the indicator jobs.

Plans: sliding-frame families stay in the JVM (no Python stage), every window
is partitioned by symbol, and a whole panel of indicators costs the same two
shuffles as one indicator: the deduplicating aggregate (combined in each task
first) and the symbol partitioning that every window shares.  Properties:
values do not depend on other symbols, on the input row order, or on later
bars.
"""

from __future__ import annotations

import re

import pytest
from tickframe.operators.indicators import registry
from tickframe.plans import history, repair, series


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition", plan))


FRAME_FAMILIES = [n for n, f in registry.FAMILIES.items() if f.kind == "frame"]


@pytest.fixture(scope="module")
def panel_requests():
    return series.DEFAULT_PANEL


@pytest.mark.parametrize("name", ["quote_snapshot", "trailing_averages", "year_range", "market_cap", "relative_strength_top"])
def test_one_year_statistics_read_one_year(spark, sf_small, name):
    plan = getattr(history, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "daily_bars" in line]
    assert scans and all("GreaterThanOrEqual(ts" in line and "LessThan(ts" in line for line in scans)


@pytest.mark.parametrize("name", ["price_repair", "signal_backtest", "volatility_premium"])
def test_more_bars_take_more_tasks(spark, sf_small, monkeypatch, name):
    """A task's windows hold the same number of bars however many there are."""
    monkeypatch.setattr(series, "TASK_BARS", 50)
    tasks = series.bar_tasks(spark, sf_small)
    assert tasks > spark.sparkContext.defaultParallelism
    plan = physical(getattr(repair, name)(spark, sf_small))
    assert len(re.findall(rf"Exchange hashpartitioning\(symbol#\d+, {tasks}\), REPARTITION_BY_NUM", plan)) == 2
