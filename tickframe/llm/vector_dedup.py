"""Near-duplicate vectors by learned binary codes and Hamming tables.

Iterative quantisation turns a sample of the vectors until their signs are balanced
and lose little; every vector then has a code of 64 signs.  Many hash tables index
the codes, each by some of the bits.  Vectors that meet in a table and whose whole
codes are close are compared by their cosine in double precision.  How many tables
there are, and what counts as close, is read off pairs made at the threshold.

Large groups of near copies would meet in all pairs.  Vectors in crowded buckets are
therefore gathered around leaders first: two vectors within half the threshold's
angle of one leader are linked for certain and are counted, not compared.

Every joined table grows with the vectors.  All joins are therefore merge joins: files
of long ids are small for their rows, and a broadcast would unpack them on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import smallest_reachable
from tickframe.llm.storage import stored

BITS = 64
#: Vectors that the rotation is learned from, about, and the steps of learning.
SAMPLE, STEPS = 20_000, 40
#: Share of the pairs at the threshold that must meet in a table.
FOUND = 0.98
#: Members beyond which a bucket looks for leaders. Links do not depend on it.
CROWDED = 64

Planes = tuple[np.ndarray, np.ndarray]


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, digest, unit``: each vector at length 1 as doubles, and a digest that equal
    ones share. Both are null for vectors that are null, empty, zero or not finite."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for row in batch.column(1):
                x = None if not row.is_valid else row.values.to_numpy(zero_copy_only=False).astype("<f8")
                if x is None or not np.isfinite(x).all() or not x.any():
                    units.append(None)
                    continue
                x = x / np.abs(x).max()  # squares of huge values would overflow
                units.append((x / np.sqrt(x @ x) + 0.0).tobytes())
            digests = [None if u is None else xxhash.xxh3_128_digest(u) for u in units]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "digest", "unit"])

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(run, "vec_id long, digest binary, unit binary")


def turned(size: int, seed: int = 0) -> np.ndarray:
    """``BITS`` directions in ``size`` dimensions: as many random rotations as are needed."""
    rng = np.random.default_rng(size + 1000 * seed)
    return np.hstack([np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-BITS // size))])[:, :BITS]


def quantised(sample: np.ndarray) -> Planes:
    """The centre and the directions whose signs describe ``sample`` best.

    The principal directions are rotated until the signs lie close to the values: the
    codes that a rotation gives fix the next rotation. Fewer dimensions than bits are
    described by several rotations, each from a different start.
    """
    centre, size = sample.mean(axis=0), sample.shape[1]
    around = sample - centre
    main = np.linalg.svd(around.T @ around)[0][:, : min(BITS, size)]
    short = around @ main
    rotations = []
    for start in range(-(-BITS // main.shape[1])):
        rotation = turned(main.shape[1], start)[:, : main.shape[1]]
        for _ in range(STEPS):
            left, _, right = np.linalg.svd(short.T @ np.where(short @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        rotations.append(main @ rotation)
    return centre, np.hstack(rotations)[:, :BITS]


def encoder(planes: dict[int, Planes]) -> Callable[[np.ndarray], np.ndarray]:
    """The function that gives vectors of one length their codes. Lengths that were
    too rare to learn from get random directions."""
    weights = np.left_shift(np.uint64(1), np.arange(BITS, dtype=np.uint64))

    def encode(x: np.ndarray) -> np.ndarray:
        centre, directions = planes.get(x.shape[1]) or (0.0, turned(x.shape[1]))
        return (((x - centre) @ directions >= 0) @ weights).astype(np.uint64).view(np.int64)

    return encode


def tables(codes: np.ndarray, others: np.ndarray, rows: int) -> tuple[list[int], int]:
    """Bits that each table looks at, and the distance up to which codes are compared.

    ``codes`` and ``others`` belong to pairs at the threshold. Tables are added until
    ``FOUND`` of them meet. A table's bits grow with half the logarithm of the rows.
    """
    apart = np.bitwise_xor(codes, others)
    width = int(round(np.log2(max(rows, 2)) / 2)) + 4
    rng, out, met = np.random.default_rng(11), [], np.zeros(len(apart), bool)
    while met.mean() < FOUND:
        mask = np.bitwise_or.reduce(np.left_shift(np.uint64(1), rng.permutation(BITS)[:width].astype(np.uint64))).view(np.int64)
        out.append(int(mask))
        met |= (apart & mask) == 0
    far = np.unpackbits(apart.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=1)
    return out, int(np.quantile(far, 0.999))


def with_cosine(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """``pairs (a, b)`` with the cosine of their vectors."""

    @F.pandas_udf("double")
    def cosine(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([float(np.frombuffer(a) @ np.frombuffer(b)) for a, b in zip(left, right)], dtype="float64")

    a = units.select(F.col("node").alias("a"), F.col("unit").alias("left"))
    b = units.select(F.col("node").alias("b"), F.col("unit").alias("right"))
    return pairs.join(a.hint("merge"), "a").join(b.hint("merge"), "b").select("a", "b", cosine("left", "right").alias("cosine"))


def learn(units: DataFrame, rows: int, cosine: float) -> tuple[Callable[[np.ndarray], np.ndarray], list[int], int]:
    """The encoder, the tables and the distance, from a sample of about ``SAMPLE`` vectors."""
    share = -(-rows // SAMPLE) or 1
    sample = [np.frombuffer(r["unit"]) for r in units.where(F.pmod(F.xxhash64("node"), F.lit(share)) == 0).select("unit").collect()]
    planes, codes, others, rng = {}, [], [], np.random.default_rng(5)
    for size in {len(x) for x in sample}:
        own = np.array([x for x in sample if len(x) == size])
        if len(own) > 2 * size:
            planes[size] = quantised(own)
        if size == 1:
            continue  # only equal and opposite vectors
        aside = rng.standard_normal(own.shape)
        aside -= (aside * own).sum(axis=1, keepdims=True) * own
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        encode = encoder(planes)
        codes.append(encode(own))
        others.append(encode(cosine * own + np.sqrt(1 - cosine**2) * aside))
    masks, reach = tables(np.concatenate(codes), np.concatenate(others), rows) if codes else ([1], 0)
    return encoder(planes), masks, reach


def gathered(members: DataFrame, units: DataFrame, cosine: float) -> DataFrame:
    """``(node, bundle)``: members of crowded buckets with a leader within half the angle."""
    order = F.xxhash64("node")
    leaders = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("node", order).alias("b")).where(F.col("n") > CROWDED)
    pairs = members.join(leaders.hint("merge"), "bucket").select(F.col("node").alias("a"), "b").distinct()
    near = with_cosine(pairs, units).where(F.col("cosine") >= ((1 + cosine) / 2) ** 0.5 + 1e-9)
    return near.groupBy(F.col("a").alias("node")).agg(F.min_by("b", F.xxhash64("b")).alias("bundle"))


def candidates(members: DataFrame, reach: int) -> DataFrame:
    """Pairs of different bundles that share a bucket and whose codes are close.

    A bucket's largest bundle is only compared with the bucket's other members.
    """
    sizes = members.groupBy("bucket", "bundle").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("n"), F.max_by("bundle", F.when(F.col("bundle").isNotNull(), F.struct("n", "bundle"))).alias("main"))
    rows = members.join(sizes.where("n > 1").hint("merge"), "bucket").withColumn("in_main", F.coalesce(F.col("bundle") == F.col("main"), F.lit(False)))
    a, b = rows.where("not in_main").alias("a"), rows.alias("b")
    pairs = a.join(b.hint("merge"), F.expr("a.bucket = b.bucket and (b.in_main or a.node < b.node)"))
    pairs = pairs.where(f"bit_count(a.code ^ b.code) <= {reach} and coalesce(a.bundle <> b.bundle, true)")
    return pairs.select(F.expr("least(a.node, b.node)").alias("a"), F.expr("greatest(a.node, b.node)").alias("b")).distinct()


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Each vector's links and class: ``vec_id, n_links, component_id, kept``.

    Vectors are linked if their cosine reaches ``cosine``; of the pairs exactly there
    about one in fifty is missed, of closer ones fewer, and no link lies below it.
    ``component_id`` is the smallest id that links lead to, ``kept`` marks that vector.

    Vectors that are null, empty, zero, or hold null or non-finite values link with
    nothing, as do vectors of different lengths. Rows that repeat an id are vectors
    of their own. A class without any id has a null ``component_id`` and is kept. An
    empty table gives no rows; other columns are not read.
    """
    rows = stored(unit_vectors(vectors).withColumn("row", F.monotonically_increasing_id()), "unit-vectors")
    same = stored(rows.where("digest is not null").groupBy("digest").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    units = rows.join(same.hint("merge"), F.col("row") == F.col("node"), "left_semi").select(F.col("row").alias("node"), "unit")
    encode, masks, reach = learn(units, same.count(), cosine)

    @F.pandas_udf("long")
    def code(units: pd.Series) -> pd.Series:
        out, sizes = np.zeros(len(units), np.int64), units.map(len).to_numpy()
        for size in np.unique(sizes):
            own = sizes == size
            out[own] = encode(np.frombuffer(b"".join(units[own])).reshape(-1, size // 8))
        return pd.Series(out)

    coded = stored(units.select("node", code("unit").alias("code"), F.length("unit").alias("size")), "vector-codes")
    bucket = F.explode(F.array(*[F.xxhash64(F.lit(i), "size", F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))
    members = coded.select("node", "code", bucket.alias("bucket"))
    bundles = stored(gathered(members, units, cosine), "vector-bundles")
    pairs = candidates(members.join(bundles.hint("merge"), "node", "left"), reach)
    links = stored(with_cosine(pairs, units).where(F.col("cosine") >= cosine).select("a", "b"), "vector-links")

    copies = same.select("node", "copies")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(copies.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.sum("copies").alias("n")).withColumnRenamed("a", "node")
    sizes = bundles.join(copies.hint("merge"), "node").groupBy("bundle").agg(F.sum("copies").alias("n"))
    inside = bundles.join(sizes.hint("merge"), "bundle").join(copies.hint("merge"), "node").select("node", (F.col("n") - F.col("copies")).alias("n"))
    counts = linked.unionByName(inside).groupBy("node").agg(F.sum("n").alias("others"))
    classes = smallest_reachable(links.unionByName(bundles.select(F.col("node").alias("a"), F.col("bundle").alias("b"))))
    nodes = same.join(counts.hint("merge"), "node", "left").join(classes.withColumnRenamed("id", "node").hint("merge"), "node", "left").select(
        "digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("class"))

    found = rows.select("vec_id", "row", "digest").join(nodes.hint("merge"), "digest", "left").withColumn("class", F.coalesce("class", "row"))
    first = found.groupBy("class").agg(F.min("vec_id").alias("component_id"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.col("component_id").isNull())
    return found.join(first.hint("merge"), "class").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", kept.alias("kept"))
