"""Packing documents into fixed-length training sequences with little padding.

A document's ids are cut into full sequences and one remainder.  Remainders are
packed like a cutting-stock problem: the histogram of their lengths is all that
the driver holds, and column generation finds patterns of lengths that fill a
sequence.  A linear program over the known patterns gives each length a price,
a knapsack table finds the pattern worth most at those prices, and patterns are
added until none is worth more than a sequence.  The rounded pattern counts are
then dealt to the pieces by their rank within their length.
"""

from __future__ import annotations

import functools
import os
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm import bpe
from tickframe.llm.storage import stored

#: How the vocabulary cuts a lower-case text before merging; blanks fall away.
WORD_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Below this character lower case and composed form depend on one character alone.
PLAIN_BELOW = "ɐ"
#: Documents read at once, and words whose ids one process remembers, about 250 MB.
SLICE, REMEMBERED = 256, 1_200_000
#: Bytes that the remembered words may have in all; a text without blanks is one word.
REMEMBERED_LENGTH = 20_000_000
#: Tokens in the unit in which the plan measures room.
UNIT = 8
#: Shares of each length that are ranked apart, so that no length meets in one task.
RANK_SHARES = 1024

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordIds:
    """Ids of texts under a vocabulary whose tokens never span white space.

    Each different word is encoded once and its ids kept as little-endian
    unsigned 32-bit bytes, so a text's ids are its words' bytes joined.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        self.rules = bpe.load(path)
        self.pattern = regex.compile(WORD_TOKEN + r"|\n")  # words are cut together, a line each
        self.special = re.compile("|".join(re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()) or r"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.length = 0

    def learn(self, words: set[bytes]) -> None:
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED or self.length > REMEMBERED_LENGTH:
            self.known.clear()
            self.length, new = 0, list(words)
        self.length += sum(map(len, new))
        texts = b"\n".join(new).decode("utf-8", "replace").split("\n")
        special = self.special.search("\n".join(texts))
        whole = [i for i, t in enumerate(texts) if (not t.isascii() and max(t) >= PLAIN_BELOW) or (special and self.special.search(t))]
        for i in whole:
            self.known[new[i]] = np.array(self.whole.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
        if whole:
            skip = set(whole)
            new, texts = ([x for i, x in enumerate(xs) if i not in skip] for xs in (new, texts))
        if new:
            self.known.update(zip(new, self.cut_and_merge(texts)))

    def cut_and_merge(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of words without special strings, all cut and merged together."""
        tokens = self.pattern.findall("\n".join(texts).lower() + "\n")
        distinct = {t: i for i, t in enumerate(dict.fromkeys(tokens))}
        ids, sizes = self.rules.encode([b"" if t == "\n" else t.encode() for t in distinct])
        of = np.fromiter(map(distinct.__getitem__, tokens), np.int64, len(tokens))
        ends = np.cumsum(sizes[of])
        first = np.cumsum(sizes)[of] - ends  # from a token's place in the text to its place among ``ids``
        raw = ids[np.repeat(first, sizes[of]) + np.arange(ends[-1])].astype("<u4").tobytes()
        stops = (4 * ends[of == distinct["\n"]]).tolist()
        return (raw[a:b] for a, b in zip([0, *stops], stops))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        cut = [t.split() for t in texts]  # bytes split at ASCII white space only
        self.learn({w for ws in cut for w in ws})
        for words in cut:
            yield b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One encoder in each process, so that its memory serves many tasks."""
    return WordIds(path)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Full sequences and the remainder of every document, with their checksums."""
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                rows = []
                texts = [t or b"" for t in batch.column(1).to_pylist()]
                for doc, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    for start in range(0, n, capacity):
                        part = memoryview(ids)[4 * start : 4 * (start + capacity)]
                        rows.append((doc, start, len(part) // 4, zlib.crc32(part), n))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(pieces, PIECE_SCHEMA)


def length_classes(capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How lengths enter the plan, which measures room in units of ``UNIT`` tokens.

    Returns the class of each length, the units an item of each class takes and
    the pieces in an item.  Lengths from ``8 * UNIT`` are rounded up to whole
    units, at most 3% and on average well under 1% of a piece.  Shorter ones
    would lose more, so an item is a bundle of equally short pieces.
    """
    short = min(8 * UNIT, capacity)
    lengths = np.arange(capacity)
    classes = np.where(lengths < short, lengths, short - 8 + -(-lengths // UNIT))
    pieces = np.r_[1, short // np.arange(1, short), np.ones(classes[-1] + 1 - min(short, classes[-1] + 1), np.int64)].astype(np.int64)
    units = np.zeros(len(pieces), np.int64)
    np.maximum.at(units, classes, -(-lengths * pieces[classes] // UNIT))
    return classes, units, pieces


def fill_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-3) -> list[tuple[int, np.ndarray]]:
    """Patterns (pieces of each size in one sequence) and how often to use each.

    Solves min(sum x) with patterns @ x = demand by the revised simplex method.
    It stops once no pattern is worth more than ``1 + tolerance`` sequences,
    which leaves the plan within that share of the best.  Rounded-down counts
    leave some pieces over; they are packed longest first into what still fits.
    """
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)  # first, each size alone
    inverse = np.diag(1 / np.diag(columns))
    amount = inverse @ demand
    for _ in range(40 * n):
        price = inverse.sum(axis=0)
        pattern, worth = best_pattern(sizes, price, capacity)
        if worth <= 1 + tolerance:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        amount = np.maximum(amount - ratio[out] * step, 0)
        amount[out] = ratio[out]
        columns[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    counts = np.floor(amount + 1e-6).astype(np.int64)
    plan, left = [], demand.astype(np.int64).copy()
    for j in np.flatnonzero(counts):
        pattern = columns[:, j].astype(np.int64)
        some = pattern > 0
        times = int(min(counts[j], (left[some] // pattern[some]).min()))
        if times:
            plan.append((times, pattern))
            left -= times * pattern
    return plan + fill_rest(sizes, left, capacity)


def best_pattern(sizes: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable pieces that fit in ``capacity``: a knapsack table over
    the room left, each size usable again and again."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fit = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        value = best[room - sizes[: fit[room]]] + price[: fit[room]]
        top = int(value.argmax())
        if value[top] > best[room - 1]:
            best[room], choice[room] = value[top], top
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return pattern, float(best[capacity])


def fill_rest(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Pack the few pieces that rounding leaves: the longest first, each sequence
    filled with the longest pieces that still fit."""
    plan, left = [], left.copy()
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            take = min(int(left[i]), room // int(sizes[i]))
            pattern[i], room = take, room - take * int(sizes[i])
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    A document is the ids of its text and ``end_id``; a null text counts as
    empty, so it is ``end_id`` alone.  Rows with an equal ``doc_id`` are packed
    as documents of their own.  An empty table gives no rows.  Columns other
    than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    classes, units, bundle = length_classes(capacity)
    pieces = stored(
        cut_documents(docs, tokenizer, capacity, end_id).withColumn("piece_id", F.monotonically_increasing_id()), "pieces"
    )
    counted = pieces.where(F.col("length") < capacity).groupBy("length").count().collect()  # at most ``capacity`` rows
    demand: Counter = Counter()
    for r in counted:
        demand[int(classes[r["length"]])] += r["count"]
    used = np.array(sorted(demand, key=lambda c: (units[c], c)), np.int64)
    items = np.array([-(-demand[c] // bundle[c]) for c in used], float)
    plan = fill_patterns(units[used], items, capacity // UNIT) if len(used) else []

    # For each size: the first rank of each pattern that uses it, how many pieces it takes, its first sequence.
    deals: dict[int, list[tuple[int, int, int]]] = {int(i): [] for i in used}
    ranks, sequences = Counter(), 0
    for times, pattern in plan:
        for i in np.flatnonzero(pattern):
            size, each = int(used[i]), int(pattern[i] * bundle[used[i]])
            deals[size].append((ranks[size], each, sequences))
            ranks[size] += times * each
        sequences += times
    table = {k: tuple(np.array(c, np.int64) for c in zip(*v)) for k, v in deals.items()}

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.empty(len(rank), np.int64)
        size, rank = size.to_numpy(), rank.to_numpy()
        for s in np.unique(size):
            own = size == s
            first, each, sequence = table[int(s)]
            at = np.searchsorted(first, rank[own], side="right") - 1
            out[own] = sequence[at] + (rank[own] - first[at]) // each[at]
        return pd.Series(out)

    full = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    size_of = F.array(*[F.lit(int(c)) for c in classes])
    rest = rest.withColumn("size", F.get(size_of, F.col("length").cast("int")))
    rest = rest.withColumn("share", F.pmod(F.xxhash64("piece_id"), F.lit(RANK_SHARES)))
    before = Window.partitionBy("size").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rest.groupBy("size", "share").count().select(
        "size", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    own = Window.partitionBy("size", "share").orderBy("piece_id")
    ranked = rest.withColumn("rank", F.row_number().over(own) - 1).join(offsets, ["size", "share"])
    dealt = ranked.withColumn("sequence_id", sequence_of("size", F.col("rank") + F.col("earlier")))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "piece_id").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0)))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    # Full pieces need no packing: each is a sequence, numbered after the packed ones.
    full = full.withColumn("sequence_id", F.lit(sequences) + F.col("piece_id")).withColumn("offset", F.lit(0).cast("long"))
    return dealt.select(columns).unionByName(full.select(columns))
