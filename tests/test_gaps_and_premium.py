"""Missing trading days and volatility premiums against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators.gaps import history_gaps
from tickframe.operators.indicators.frames import volatility_measures
from tickframe.plans import repair
from tickframe.sources.options import volatility_premium

DAY = dt.date(2024, 1, 1)


def gaps(days):
    """Each venue's calendar and each symbol's runs of missing days, day by day."""
    out = []
    for venue in {v for v, _, _ in days}:
        own = {}
        for v, s, d in days:
            if v == venue:
                own.setdefault(s, set()).add(d)
        calendar = [d for d in sorted({d for ds in own.values() for d in ds})
                    if 2 * sum(d in ds for ds in own.values()) > sum(min(ds) <= d <= max(ds) for ds in own.values())]
        for s, ds in own.items():
            run = []
            for d in [d for d in calendar if d > min(ds)] + [None]:
                if d is not None and d not in ds:
                    run.append(d)
                elif run:
                    out.append((s, run[0], run[-1], len(run), max(ds) < run[-1]))
                    run = []
    return sorted(out)


@pytest.mark.parametrize("seed", range(4))
def test_gaps_equal_a_walk_over_the_calendar(spark, seed):
    rng, rows = random.Random(seed), []
    for venue, symbols in (("=NMS", "ABCDE"), ("", "FG"), ("=LSE", "H")):
        for s in symbols:
            first, last = rng.randint(0, 15), rng.randint(16, 40)
            own = {d for d in range(first, last) if d % 7 < 5 and rng.random() < 0.75} | ({rng.choice([5, 6, 12, 13])} if rng.random() < 0.6 else set()) | {first}
            rows += [(venue, s, DAY + dt.timedelta(days=d)) for d in own]
    got = history_gaps(spark.createDataFrame(rows, "venue string, symbol string, day date")).collect()
    assert sorted(map(tuple, got)) == gaps(rows)


def test_premium_at_the_nearest_strike(spark):
    now = dt.datetime(2024, 5, 10, 20)
    soon, past = dt.date(2024, 6, 21), dt.date(2024, 5, 9)
    contracts = [
        ("A", soon, 90.0, 0.5, now), ("A", soon, 110.0, 0.7, now), ("A", soon, 90.0, 0.3, now), ("A", soon, 100.0, 0.0, now), ("A", soon, 99.0, float("nan"), now),
        ("A", past, 100.0, 0.9, now), ("A", soon, 100.0, 0.9, now - dt.timedelta(days=1)), ("B", soon, 5.0, 0.2, now),
    ]
    bars = [("A", now - dt.timedelta(days=2), 100.0, 0.25), ("A", now - dt.timedelta(days=1), 0.0, 0.9), ("A", now + dt.timedelta(days=1), 110.0, 0.9)]
    got = volatility_premium(
        spark.createDataFrame(contracts, "symbol string, expiration date, strike double, implied_volatility double, fetched_at timestamp"),
        spark.createDataFrame(bars, "symbol string, ts timestamp, close double, volatility double")).collect()
    rows = {r["symbol"]: tuple(r)[1:] for r in got}
    assert len(got) == 2 and rows["A"] == pytest.approx((soon, 100.0, 90.0, 0.4, 0.25, 0.15))
    assert rows["B"] == (soon, None, None, None, None, None)


def test_only_symbols_with_options_are_repaired(spark, sf_small, tmp_path):
    for f in os.listdir(sf_small):
        if f != "option_contracts.parquet":
            os.symlink(os.path.join(sf_small, f), tmp_path / f)
    folder = str(tmp_path)
    given = spark.read.parquet(os.path.join(sf_small, "option_contracts.parquet"))
    some = given.where(F.col("symbol").isin([r[0] for r in given.select("symbol").distinct().orderBy("symbol").limit(3).collect()]))
    for name in (None, "UNKNOWN"):
        some = some.unionByName(given.limit(4).withColumn("symbol", F.lit(name)))
    some.write.parquet(os.path.join(folder, "option_contracts.parquet"))

    job = repair.volatility_premium(spark, folder)
    plan = job._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "Relation [" in line and "adj_close" in line)
    assert "LeftSemi" in next(line for line in reversed(plan[:scan]) if "Join" in line)

    unfiltered = volatility_premium(some, volatility_measures(repair.price_repair(spark, folder)).select("symbol", "ts", "close", "volatility"))
    assert sorted(map(repr, job.collect())) == sorted(map(repr, unfiltered.collect())) != []
    given.limit(0).write.mode("overwrite").parquet(os.path.join(folder, "option_contracts.parquet"))
    assert repair.volatility_premium(spark, folder).collect() == []
