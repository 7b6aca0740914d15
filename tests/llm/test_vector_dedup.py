"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tickframe.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, node long, bucket string"


def near(rng, x, cosine):
    aside = rng.standard_normal(len(x))
    aside -= (aside @ x) * x / (x @ x)
    return cosine * x / np.linalg.norm(x) + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside)


def all_pairs(vectors, cosine=0.9):
    """Each vector's links and the smallest position that links lead to."""
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v) for v in vectors]
    n = len(vectors)
    linked = np.zeros((n, n), bool)
    for size in {len(v) for v, g in zip(vectors, good) if g}:
        at = [i for i in range(n) if good[i] and len(vectors[i]) == size]
        x = np.array([vectors[i] for i in at], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        linked[np.ix_(at, at)] = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    group = np.arange(n)
    while True:
        least = np.minimum(group, np.where(linked, group, n).min(axis=1))
        if (least == group).all():
            return linked.sum(axis=1), group
        group = least


def run(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x") for i, v in enumerate(vectors)]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).toPandas().sort_values("vec_id")
    assert got["vec_id"].tolist() == list(range(len(vectors)))
    assert (got["kept"] == (got["vec_id"] == got["component_id"])).all()
    return got


@pytest.mark.parametrize("crowded", [64, 5])
def test_copies_and_odd_vectors_equal_all_pairs(spark, crowded, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CROWDED", crowded)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 64)) + 0.3
    vectors = list(base) + [near(rng, base[i], 0.99) for i in range(40)] + [near(rng, base[0], 0.992) for _ in range(150)] + [base[1]] * 30 + [3.0 * base[2], -base[3]]
    vectors += [None, [], [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0], [1.0, 2.1], [2.0], [1e-30, 2e-30], [-1.0]]
    got = run(spark, vectors)
    n_links, group = all_pairs(vectors)
    assert (got["n_links"] == n_links).all() and (got["component_id"] == group).all()


def test_nine_of_ten_links_at_the_threshold_are_found(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((1500, 64))
    vectors = list(base) + [near(rng, x, c) for x, c in zip(base, np.linspace(0.89, 0.93, 1000))]
    got = run(spark, vectors)
    n_links, _ = all_pairs(vectors)
    assert (got["n_links"] <= n_links).all() and got["n_links"].sum() >= 0.95 * n_links.sum()


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0]), (5, [-1.0, 0.0])]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (5, 0, 5, True)], key=str)


def test_no_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_no_table_is_broadcast(spark):
    """Tables of links and ids have small files, and many rows when unpacked."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(c) for c in rng.standard_normal(8)], 1, "x") for i in range(50)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
