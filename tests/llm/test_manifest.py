"""The hash tree and its proofs against a tree built level by level, on made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tickframe.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, part int"


def h(*values: str) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def climb(nodes):
    """The root above ``nodes`` and every node's siblings, from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            siblings[i].append((nodes[first:place], nodes[place + 1 : first + 8]))
            at[i] = place // 8
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[lang] = (own, *climb([leaf(r, r["text"]) for r in own]))
    root, above = climb([trees[x][1] for x in langs])
    out = []
    for lang, upper in zip(langs, above):
        own, subroot, paths = trees[lang]
        for row, path in zip(own, paths):
            node = leaf(row, row["text"] and row["text"].lower())
            for before, after in path + upper:
                node = h(*before, node, *after)
            out.append((row["doc_id"], leaf(row, row["text"]), subroot, root, h(*[x for b, a in path + upper for x in b + a]), node, node == root))
    return out


@pytest.mark.parametrize("levels", [0, 1, 4])
def test_proofs_equal_a_tree_built_level_by_level(spark, levels, monkeypatch):
    monkeypatch.setattr(manifest, "PART_LEVELS", levels)
    rng = random.Random(levels)
    sizes = {"en": 150, None: 9, "": 8, "de": 1, "é": 65, "zh": 17, "a": 2, "b": 64, "c": 3, "d": 10}
    rows = []
    for lang, n in sizes.items():
        rows += [(rng.choice([None, rng.randint(0, 500)]) if i % 11 == 0 else rng.randint(0, 10**9), rng.choice([None, "", "web"]), lang, None,
                  rng.choice([None, "", "Text É", "text", f"t{i}"]), "x", 1) for i in range(n)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = manifest.manifest(docs, received=F.lower("text")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected([r.asDict() for r in docs.collect()]), key=str)


def test_one_document_is_its_own_root(spark):
    row = spark.createDataFrame([(1, "s", "en", 4, "Text", "x", 1)], SCHEMA)
    got = manifest.manifest(row).first()
    assert got["leaf"] == got["subroot"] == got["root"] == got["folded_root"] and got["verified"] and got["proof_sha256"] == h()


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
