"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one hash tree per language; the trees' roots are the leaves
of a last tree.  Ordered leaves are dealt to aligned parts of ``8 ** PART_LEVELS``.
Each part hashes its own subtree.  Then parts exchange roots like a butterfly: in
every round the eight parts that differ in one digit of their number swap the nodes
they have reached, and each hashes the common parent itself.  So every part ends up
with the whole path to the root, and nothing has to be handed down again.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

FANOUT = 8
#: Levels of the tree inside one part: 4,096 leaves.
PART_LEVELS = 4
_PATH = "array<struct<before: string, after: string>>"


def depth(leaves: int) -> int:
    """Levels above ``leaves`` leaves."""
    out = 0
    while FANOUT**out < leaves:
        out += 1
    return out


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, the position within ``tree`` from 0, and ``leaves``, the tree's size.

    Rows are sorted by ranges, so that no tree has to fit into one task.
    """
    rows = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).withColumn("at", F.monotonically_increasing_id())
    rows = stored(rows, "ordered-leaves").withColumn("range", F.shiftright("at", 33))
    runs = rows.groupBy(tree, "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(tree).orderBy("range")) - F.col("n")
    runs = runs.withColumn("before", before).withColumn("leaves", F.sum("n").over(Window.partitionBy(tree))).drop("n")
    return rows.join(runs, [tree, "range"]).withColumn("place", F.expr("at - first + before")).drop("at", "first", "before", "range")


def hashed(nodes: list[str]) -> list[str]:
    """The level above ``nodes``: every run of eight becomes its hash."""
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def exchanged(parts: DataFrame, most: int) -> DataFrame:
    """``parts (tree, size, part, node)`` with ``node`` the tree's root and ``path`` the siblings on the way there.

    ``size`` is the tree's number of parts and ``most`` the largest one.  In a round
    each part stands for the subtree it has hashed and meets the one part of every
    neighbouring subtree that has the same lower digits.  If the last subtree is cut
    short, its parts also stand in for the partners it lacks.
    """
    out = parts.withColumn("path", F.expr(f"cast(array() as {_PATH})"))
    for level in range(depth(most)):
        span = FANOUT**level
        lower, last = F.col("part") % span, F.floor((F.col("size") - 1) / span)
        width = F.col("size") - last * span
        stands = F.when(F.floor(F.col("part") / span) == last, F.sequence(lower, F.lit(span - 1).cast("long"), width)).otherwise(F.array(lower))
        met = out.withColumn("lower", F.explode(stands)).groupBy("tree", "size", F.floor(F.col("part") / (span * FANOUT)).alias("upper"), "lower").agg(
            F.sort_array(F.collect_list(F.struct("part", "node", "path"))).alias("run"))
        each = met.select("tree", "size", "lower", F.col("run.node").alias("nodes"), F.posexplode("run").alias("i", "own"))
        each = each.where(F.col("own.part") % span == F.col("lower"))
        siblings = F.struct(
            F.array_join(F.slice("nodes", F.lit(1), F.col("i")), "").alias("before"),
            F.array_join(F.slice("nodes", F.col("i") + 2, F.lit(FANOUT)), "").alias("after"))
        open_ = F.col("size") > span
        out = each.select(
            "tree", "size", F.col("own.part").alias("part"),
            F.when(open_, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("own.node")).alias("node"),
            F.when(open_, F.concat("own.path", F.array(siblings))).otherwise(F.col("own.path")).alias("path"))
    return out


def largest(parts: DataFrame) -> int:
    return parts.agg(F.max("size")).first()[0] or 0


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Every document's leaf, its language's root, the dataset's root and a proof.

    ``proof_sha256`` digests the siblings on the way from the leaf to the root.
    ``received`` is the text as it has arrived somewhere, by default the text itself:
    its leaf is folded with the siblings to ``folded_root``, and ``verified`` tells
    whether that is the root.

    Leaves are ordered by ``doc_id``, null first, and rows that repeat an id by their
    leaf; equal rows are separate leaves with equal digests.  Null values and empty
    texts differ in the leaf.  A null language is a tree of its own, the first one.
    An empty table gives no rows; columns besides ``doc_id, source, lang, n_chars,
    text`` are not read.
    """
    key = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree")
    checked = leaf(*key, F.col("text") if received is None else received)
    rows = stored(docs.select("doc_id", tree, leaf(*key, F.col("text")).alias("leaf"), checked.alias("received")), "leaves")
    size = FANOUT**PART_LEVELS
    rows = stored(ranked(rows, "tree", "doc_id", "leaf").withColumn("part", F.floor(F.col("place") / size)), "ranked-leaves")

    def levels(own: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        own = own.sort_by("place")
        out = [own["leaf"].to_pylist()]
        for _ in range(min(PART_LEVELS, depth(own["leaves"][0].as_py()))):
            out.append(hashed(out[-1]))
        return own, out

    def subtree(own: pa.Table) -> pa.Table:
        own, nodes = levels(own)
        parts = -(-own["leaves"][0].as_py() // size)
        return pa.table({"tree": own["tree"][:1], "size": pa.array([parts], pa.int64()), "part": own["part"][:1], "node": nodes[-1]})

    parts = stored(rows.groupBy("tree", "part").applyInArrow(subtree, "tree string, size long, part long, node string"), "subtrees")
    paths = stored(exchanged(parts, largest(parts)), "subtree-paths")

    roots = ranked(paths.where("part = 0").select(F.lit("").alias("all"), F.col("tree").alias("of"), "node"), "all", "of")
    roots = stored(roots.select(F.col("all").alias("tree"), F.col("leaves").alias("size"), F.col("place").alias("part"), "of", "node"), "tree-roots")
    above = exchanged(roots.drop("of"), largest(roots)).select("part", F.col("node").alias("root"), F.col("path").alias("above"))
    above = roots.join(above, "part").select(F.col("of").alias("tree"), "root", "above")
    paths = paths.join(above, "tree").select("tree", "part", F.col("node").alias("subroot"), "root", F.concat("path", "above").alias("path"))

    def prove(own: pa.Table, path: pa.Table) -> pa.Table:
        own, nodes = levels(own)
        runs = [["".join(level[i : i + FANOUT]) for i in range(0, len(level), FANOUT)] for level in nodes[:-1]]
        subroot, root = path["subroot"][0].as_py(), path["root"][0].as_py()
        upper = [(s["before"], s["after"]) for s in path["path"][0].as_py()]
        upper_text, proofs, folded = "".join(b + a for b, a in upper), [], []
        for i, node in enumerate(own["received"].to_pylist()):
            proof = hashlib.sha256()
            for level in runs:
                i, digit = divmod(i, FANOUT)
                before, after = level[i][: 64 * digit], level[i][64 * digit + 64 :]
                proof.update((before + after).encode())
                node = hashlib.sha256((before + node + after).encode()).hexdigest()
            proof.update(upper_text.encode())
            for before, after in upper:
                node = hashlib.sha256((before + node + after).encode()).hexdigest()
            proofs.append(proof.hexdigest())
            folded.append(node)
        same = [x == root for x in folded]
        return pa.table({
            "doc_id": own["doc_id"], "leaf": own["leaf"], "subroot": [subroot] * len(own), "root": [root] * len(own),
            "proof_sha256": proofs, "folded_root": folded, "verified": same})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("tree", "part").cogroup(paths.groupBy("tree", "part")).applyInArrow(
        prove, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
