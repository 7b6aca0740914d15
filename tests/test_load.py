"""The nightly load: complete tables, replaced together."""

from __future__ import annotations

import pytest

from tickframe.plans import load, payloads
from tickframe.sources import search


def test_reruns_replace_and_a_stop_midway_changes_nothing(spark, sf_small, monkeypatch):
    first = sorted(map(tuple, load.vendor_load(spark, sf_small).collect()))
    assert first == sorted(map(tuple, load.vendor_load(spark, sf_small).collect()))
    counts = {name: (rows, symbols) for name, rows, symbols in first}
    for name, job in {"chart_bars": payloads.chart_bars_ingest, "earnings_dates": payloads.earnings_dates_ingest, "news": payloads.news_ingest,
                      "insider_roster": payloads.insider_roster_ingest, "option_chain": payloads.option_chain_ingest}.items():
        rows = job(spark, sf_small)
        assert sorted(map(str, rows.collect())) == sorted(map(str, load.loaded(spark, sf_small, name).select(rows.columns).collect()))
        assert counts[name] == (rows.count(), rows.select("symbol").where("symbol is not null").distinct().count())
    status = payloads.payload_status(spark, sf_small)
    assert counts["rejected_responses"][0] == status.where("status <> 'ok'").count()

    def broken(_):
        raise RuntimeError("stopped midway")

    monkeypatch.setattr(search, "news", broken)
    with pytest.raises(RuntimeError):
        load.vendor_load(spark, sf_small)
    assert first == sorted(map(tuple, load.loaded(spark, sf_small, "received").collect()))

    real = load.typed_tables
    monkeypatch.undo()
    monkeypatch.setattr(load, "typed_tables", lambda r: real(r) | {"insider_roster": real(r)["insider_roster"].selectExpr("*", "raise_error('stopped') as x")})
    with pytest.raises(Exception, match="stopped"):
        load.vendor_load(spark, sf_small)
    assert first == sorted(map(tuple, load.loaded(spark, sf_small, "received").collect()))
    assert load.loaded(spark, sf_small, "chart_bars").count() == counts["chart_bars"][0]
