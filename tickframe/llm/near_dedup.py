"""Near duplicates by MinHash bands and sequential Bayesian verification.

Documents are sets of word shingles.  Equal sets are joined by digest first.
The others get a MinHash signature, whose bands put likely pairs into common
buckets.  A candidate pair's signatures are compared batch by batch; after each
batch the posterior of its similarity tells whether it can still reach the
threshold, and a pair is dropped once that is less likely than the chosen miss
probability.  Pairs that survive all batches are confirmed on their full sets.

A bucket never yields all its pairs.  First its members are compared with a
leader.  Members that end up in one class need no further comparison.  Those of
different classes are then compared in blocks that hold their signatures and
sets, and only confirmed links become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.components import smallest_reachable
from tickframe.llm.storage import stored

#: Bands and hashes per band: a pair at similarity 0.8 shares no band once in 65,000 times.
BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
#: Signature values compared between two looks at the posterior, and the chance with
#: which a pair at the threshold may be dropped.
BATCH, MISS = 20, 1e-5
#: Orders in which buckets choose leaders, and rounds with leaders.
ORDERS, LEADER_ROUNDS = 4, 2
#: Buckets of up to ``FEW`` members yield their pairs; larger ones are compared in
#: blocks of about ``BLOCK`` members with ``BLOCK_SHINGLES`` shingles at most.
FEW, BLOCK, BLOCK_SHINGLES = 5, 512, 1_000_000
REMEMBERED = 500_000
#: Words of 64 bits in the filter that picks the documents whose sets are compared.
FILTER_WORDS = 1 << 19

_RANDOM = np.random.default_rng(7)
_FACTOR = (_RANDOM.integers(0, 2**31, (HASHES, 1), np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFT = _RANDOM.integers(0, 2**32, (HASHES, 1), np.uint32)
_P = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of ``text``.

    Letters A-Z count as lower case and words end at ASCII white space.  Fewer
    words than ``width`` make one shingle; no words make none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    of = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(of))
    mixed = np.full(len(of) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed * _P) ^ of[i : len(of) - width + 1 + i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> bytes:
    """The low 16 bits of the smallest value under each hash function."""
    low = found.astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        least = np.minimum(least, (low[None, i : i + 4096] * _FACTOR + _SHIFT).min(axis=1))
    return least.astype("<u2").tobytes()


def with_signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` for every row of ``docs``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py() or b"", width, hashes)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                signatures.append(signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, signature binary")


def least_matches(threshold: float) -> np.ndarray:
    """After each batch, the matches below which a pair is dropped.

    With ``m`` of ``n`` values equal and no prior knowledge, the similarity follows
    a Beta distribution; a pair stays while it may reach ``threshold`` with a
    probability of ``MISS`` or more.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(x) + (n - m) * np.log1p(-x)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        chance = density[:, x >= threshold].sum(axis=1) / density.sum(axis=1)
        out.append(int(np.argmax(chance >= MISS)))
    return np.array(out)


def likely(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sizes and signatures leave the threshold within reach."""
    needed = least_matches(percent / 100)

    @F.pandas_udf("boolean")
    def in_reach(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), "<u2").reshape(-1, HASHES) for s in (left, right))
        alive, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
        for step, least in enumerate(needed):
            part = slice(step * BATCH, (step + 1) * BATCH)
            matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
            stay = matches >= least
            alive, matches = alive[stay], matches[stay]
        out = np.zeros(len(a), bool)
        out[alive] = True
        return pd.Series(out)

    a = signed.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), F.col("signature").alias("left"))
    b = signed.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("m"), F.col("signature").alias("right"))
    close = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    return pairs.join(a, "a").join(b, "b").where(close).where(in_reach("left", "right")).select("a", "b")


def alike(own: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union."""
    both = int((own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other).sum())
    return 100 * both >= percent * (len(own) + len(other) - both)


def id_filter(wanted: DataFrame) -> np.ndarray:
    """A table of bits, at most 4 MB, in which the hash of every wanted ``doc_id`` sets one."""
    number = F.xxhash64("doc_id")
    word, bit = number.bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word"), F.shiftrightunsigned(number, 58).cast("int").alias("bit")
    rows = wanted.select(word, bit).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    out = np.zeros(FILTER_WORDS, np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(doc_id, found)``: the shingle sets of the documents in ``wanted``, as bytes.

    Texts are never shuffled: a filter of the wanted ids picks them where they are
    read.  It may let some others through, which later joins leave out.
    """
    bits = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            number = batch.column(2).to_numpy()
            word, bit = number & (FILTER_WORDS - 1), number.view(np.uint64) >> np.uint64(58)
            own = batch.filter(pa.array(bits.value[word].view(np.uint64) >> bit & np.uint64(1) == 1))
            sets = pa.array([shingles(t.as_py(), width, hashes).tobytes() for t in own.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([own.column(0), sets], ["doc_id", "found"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")
    sets = texts.withColumn("number", F.xxhash64("doc_id")).mapInArrow(cut, "doc_id long, found binary")
    return stored(sets.where("length(found) > 0"), "candidate-sets")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the wanted similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            keep = []
            for a, left, right in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if a != last:  # a document's pairs mostly follow each other
                    last, own = a, np.frombuffer(left.as_py(), np.uint64)
                keep.append(alike(own, np.frombuffer(right.as_py(), np.uint64), percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    sets = shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    a = sets.select(F.col("doc_id").alias("a"), F.col("found").alias("left"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("found").alias("right"))
    return pairs.join(b, "b").join(a, "a").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def buckets(signed: DataFrame) -> DataFrame:
    """``(bucket, band, doc_id, n_shingles)`` for every band of every signature."""
    of = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        F.xxhash64(i, F.substring("signature", i * (2 * ROWS) + 1, F.lit(2 * ROWS))).alias("bucket"), i.alias("band")))
    return signed.select("doc_id", "n_shingles", F.explode(of).alias("of")).select("of.bucket", "of.band", "doc_id", "n_shingles")


def shared_buckets(signed: DataFrame) -> DataFrame:
    """The rows of ``buckets`` that are not alone in theirs; no other row can lead to a pair."""
    members = buckets(signed)
    several = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(several.select("bucket"), "bucket", "left_semi")


def leader_pairs(members: DataFrame, round_no: int) -> DataFrame:
    """Each member beside its bucket's leader, unless they share a class already."""
    order = F.xxhash64("doc_id", F.col("band") % ORDERS, F.lit(round_no))
    heads = members.groupBy("bucket").agg(
        F.min_by(F.struct("doc_id", "class"), order).alias("head"), F.min("class").alias("low"), F.max("class").alias("high")
    ).where("low <> high").select("bucket", F.col("head.doc_id").alias("leader"), F.col("head.class").alias("leads"))
    pairs = members.join(heads, "bucket").where("class <> leads")
    return pairs.select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct()


def pairs_of_few(mixed: DataFrame) -> DataFrame:
    """All pairs of different classes in buckets of up to ``FEW`` members."""
    place = Window.partitionBy("bucket").orderBy("doc_id")
    earlier = F.array(*[F.lag(F.struct("doc_id", "class"), k).over(place) for k in range(1, FEW)])
    rows = mixed.where(F.col("n") <= FEW).select("doc_id", "class", earlier.alias("earlier"))
    rows = rows.select("doc_id", F.explode(F.filter("earlier", lambda e: e["class"] != F.col("class"))).alias("other"))
    return rows.select(F.col("other.doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()


def links_of_many(mixed: DataFrame, signed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between different classes in larger buckets.

    The members of a bucket's main class need no comparison among themselves, so
    every other member is compared with all.  Both kinds are dealt to blocks, and
    each task compares two blocks: signatures batch by batch, then the full sets
    of pairs that sizes and signatures leave within reach.
    """
    needed = least_matches(percent / 100)

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        band, low, high = (k.as_py() for k in key[1:])
        block, ids, classes, sizes = (rows[c].to_numpy() for c in ("block", "doc_id", "class", "n_shingles"))
        values = np.frombuffer(b"".join(rows["signature"].to_pylist()), "<u2").reshape(-1, HASHES)
        found = [np.frombuffer(f, np.uint64) for f in rows["found"].to_pylist()]
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, joined = [], set()
        for at in range(0, len(left), 64):
            own = left[at : at + 64]
            matches = np.zeros((len(own), len(right)), np.uint8)
            for k in range(BATCH):
                matches += values[own, k][:, None] == values[right, k]
            n, m = sizes[own][:, None], sizes[right]
            close = 100 * np.minimum(n, m) >= percent * np.maximum(n, m)
            once = ids[own][:, None] < ids[right] if low == high else True
            x, y = np.nonzero((matches >= needed[0]) & close & once & (classes[own][:, None] != classes[right]))
            count, a, b = matches[x, y].astype(np.int64), own[x], right[y]
            for step in range(1, len(needed)):
                part = slice(step * BATCH, (step + 1) * BATCH)
                count = count + (values[a, part] == values[b, part]).sum(axis=1)
                stay = count >= needed[step]
                count, a, b = count[stay], a[stay], b[stay]
            # A pair may share several buckets: it is compared in the first band they share, if
            # that bucket is not a small one, whose pairs are compared elsewhere.
            first = (values[a] == values[b]).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
            for i, j in zip(a[first].tolist(), b[first].tolist()):
                # One link joins two classes; more would change nothing.
                pair = (classes[i], classes[j]) if classes[i] < classes[j] else (classes[j], classes[i])
                if pair not in joined and alike(found[i], found[j], percent):
                    joined.add(pair)
                    links.append((int(ids[i]), int(ids[j])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    def blocks(members: Column, shingles_in: Column) -> Column:
        return F.ceil(F.greatest(members / BLOCK, shingles_in / BLOCK_SHINGLES))

    number = F.xxhash64("doc_id", "bucket")
    rows = mixed.where(F.col("n") > FEW).withColumn("others", blocks(F.col("n") - F.col("most"), F.col("size") - F.col("main_size")))
    rows = rows.withColumn("mains", blocks(F.col("most"), F.col("main_size"))).withColumn("other", F.col("class") != F.col("main"))
    rows = rows.withColumn("block", F.when(F.col("other"), F.pmod(number, "others")).otherwise(F.col("others") + F.pmod(number, "mains")))
    last = F.col("others") - 1 + F.when(F.col("other"), F.col("mains")).otherwise(0)
    rows = rows.withColumn("facing", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    rows = rows.join(signed.select("doc_id", "signature"), "doc_id").join(sets, "doc_id").select(
        "bucket", "band", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high"),
        "block", "doc_id", "class", "n_shingles", "signature", "found")
    return rows.groupBy("bucket", "band", "low", "high").applyInArrow(compare, "a long, b long")


def remaining_links(members: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between documents that share a bucket but no class yet, enough to join all classes that have one."""
    order = F.struct("count", "class")
    sizes = members.groupBy("bucket", "class").agg(F.count(F.lit(1)).alias("count"), F.sum("n_shingles").alias("size"))
    sizes = sizes.groupBy("bucket").agg(
        F.sum("count").alias("n"), F.max("count").alias("most"), F.max_by("class", order).alias("main"),
        F.sum("size").alias("size"), F.max_by("size", order).alias("main_size"))
    mixed = stored(members.join(sizes.where("most < n"), "bucket"), "mixed-buckets")
    few = confirmed(stored(likely(pairs_of_few(mixed), signed, percent), "likely-pairs"), docs, width, percent)
    sets = shingle_sets(docs, mixed.where(F.col("n") > FEW), width)
    return few.unionByName(links_of_many(mixed, signed, sets, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each row's class of near duplicates: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their shingle sets share ``percent`` of their union;
    ``component_id`` is the smallest id that links lead to and ``kept`` marks that
    document.  Null, empty and blank texts have no shingles and stay alone, kept.
    Equal texts share a class.  Rows that repeat a ``doc_id`` get a decision each,
    by their own text.  An empty table gives no rows; other columns are not read.
    """
    signed = stored(with_signatures(docs, width), "signatures")
    same = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    same = stored(same, "equal-sets")
    one = stored(signed.join(same, "digest").where("doc_id = first").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "signature"), "distinct-signatures")
    links, classes, compared = None, None, None
    shared = stored(shared_buckets(one), "shared-buckets")
    for round_no in range(LEADER_ROUNDS + 1):
        if classes is None:
            members = shared.withColumn("class", F.col("doc_id"))
        else:
            members = shared.join(classes, shared["doc_id"] == classes["id"], "left").withColumn("class", F.coalesce("component", "doc_id"))
        if round_no < LEADER_ROUNDS:
            pairs = leader_pairs(members, round_no)
            pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "candidate-pairs")
            compared = pairs if compared is None else compared.unionByName(pairs)
            found = confirmed(stored(likely(pairs, one, percent), "likely-pairs"), docs, width, percent)
        else:
            found = remaining_links(members, one, docs, width, percent)
        found = stored(found, "confirmed-links")
        links = found if links is None else links.unionByName(found)
        classes = stored(smallest_reachable(links), "classes")
        links = classes.select(F.col("id").alias("a"), F.col("component").alias("b"))
    rows = signed.join(same, "digest", "left").join(classes, F.col("first") == F.col("id"), "left")
    component = F.coalesce("component", "first", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
