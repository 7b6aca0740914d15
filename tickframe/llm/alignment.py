"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers end a token before every blank that follows a visible character.
A text is cut there, each different piece is encoded once while a process
remembers it, and texts are put together again from the remembered ids.  Every
batch of documents is then aligned with two as-of merges keyed by document: each
token's start finds the other side's token that covers it.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored
from tickframe.llm.token_counts import TokenCounter

#: Pieces aligned in one merge, and token ids that one process remembers.
SLICE, REMEMBERED = 60_000, 3_000_000
#: A block of documents counts its id pairs together; it ends after so many
#: different pairs or links.
BLOCK_PAIRS, BLOCK_LINKS = 200_000, 3_000_000

PARTS = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
         "links array<int>, pairs array<long>, counts array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def pieces(text: str) -> list[str]:
    """``text`` cut at single blanks after visible characters; the blanks are left out."""
    return re.split(r"(?<=\S) ", text) if re.search(r"^ |\s ", text) else text.split(" ")


class Ragged:
    """Many short id lists in one array."""

    def __init__(self) -> None:
        self.ids, self.first, self.size = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def extend(self, ids: np.ndarray, size: np.ndarray) -> None:
        self.first = np.r_[self.first, len(self.ids) + np.cumsum(size) - size]
        self.size, self.ids = np.r_[self.size, size], np.r_[self.ids, ids]

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the lists ``which``, one after another, and each list's length."""
        size = self.size[which]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return self.ids[np.repeat(self.first[which], size) + inside], size


class TokenizerPair:
    """Ids that a byte-level vocabulary and a sentence-piece model give to pieces."""

    def __init__(self, byte_level: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor

        counter = TokenCounter(byte_level)
        self.cut, self.rules = counter.pre_tokens, counter.rules
        self.model = SentencePieceProcessor(model_file=piece_model)
        self.blank = self.model.piece_to_id("▁")
        size = self.model.get_piece_size()
        self.bytes_b = [self._bytes(i) for i in range(size)]
        self.length_b = np.array([len(x) for x in self.bytes_b], np.int64)
        self.length_a = self._lengths(byte_level)
        top = max(len(self.length_a), size)
        # Each id as text, followed by each of the marks that can end it.
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(top)], object).reshape(3, top)
        self.forget()

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    @staticmethod
    def _lengths(path: str) -> np.ndarray:
        from tokenizers import Tokenizer

        vocab = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
        out = np.zeros(max(vocab.values()) + 1, np.int64)
        out[list(vocab.values())] = [len(x) for x in vocab]
        return out

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.a, self.b, self.same = Ragged(), Ragged(), np.empty(0, bool)

    def places(self, parts: list[str]) -> np.ndarray:
        """Where the ids of each piece are remembered; new pieces are encoded first."""
        new = list(set(parts) - self.known.keys())
        if len(self.a.ids) > REMEMBERED:
            self.forget()
            new = list(set(parts))
        if new:
            words = [self.cut(" " + x) for x in new]
            distinct = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
            table = Ragged()
            table.extend(*self.rules.encode(list(distinct)))
            ids, sizes = table.take(np.fromiter((distinct[w] for ws in words for w in ws), np.int64))
            ends = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, words)])]
            self.a.extend(ids, np.diff(ends))
            # The model puts a blank before a text, but not before an empty one.
            other = [found if x else [self.blank] for x, found in zip(new, self.model.encode(new, num_threads=1))]
            self.b.extend(np.fromiter((i for ids in other for i in ids), np.int64), np.fromiter(map(len, other), np.int64, len(other)))
            same = [b"".join(map(self.bytes_b.__getitem__, ids)) == b" " + x.encode() for x, ids in zip(new, other)]
            self.same = np.r_[self.same, same].astype(bool)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))


@functools.lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, piece_model: str) -> TokenizerPair:
    """One pair in each process, so that its memory serves many tasks."""
    return TokenizerPair(byte_level, piece_model)


def overlaps(doc_a: np.ndarray, start_a: np.ndarray, doc_b: np.ndarray, start_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens of one document that share a byte, as positions in A and B.

    Tokens cover their document without gaps.  Of two that overlap, the later start
    lies in the other token, so looking up the starts of both sides finds every pair.
    """
    a = pd.DataFrame({"doc": doc_a, "at": start_a, "a": np.arange(len(doc_a))})
    b = pd.DataFrame({"doc": doc_b, "at": start_b, "b": np.arange(len(doc_b))})
    by_a = pd.merge_asof(a, b, on="at", by="doc")
    by_b = pd.merge_asof(b, a, on="at", by="doc")
    by_b = by_b[start_a[by_b["a"]] != by_b["at"]]  # equal starts are found already
    return np.r_[by_a["a"], by_b["a"]], np.r_[by_a["b"], by_b["b"]]


class Document:
    """What is known of one document while its pieces are aligned."""

    def __init__(self) -> None:
        self.n_a = self.n_b = self.n_groups = 0
        self.links: list[np.ndarray] = []
        self.digest, self.same = None, True

    def add_groups(self, text: str) -> None:
        if self.digest is None:
            self.digest = hashlib.sha256(text.encode())
        else:
            self.digest.update(b";" + text.encode())


def slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Pieces to align together, with their documents and each one's number of pieces.
    Long documents go on in the next slice."""
    docs, sizes, parts = [], [], []
    for i, text in enumerate(texts):
        own = pieces(text) if text else []
        for at in range(0, len(own), SLICE):
            some = own[at : at + SLICE]
            if parts and len(parts) + len(some) > SLICE:
                yield docs, sizes, parts
                docs, sizes, parts = [], [], []
            docs.append(i)
            sizes.append(len(some))
            parts += some
    if parts:
        yield docs, sizes, parts


def align(texts: list[str | None], pair: TokenizerPair, index: dict[int, int], counts: list[int]) -> list[Document]:
    """Align every text.  ``index`` numbers the id pairs met so far and ``counts``
    how often each was linked; both grow."""
    out = [Document() for _ in texts]
    for docs, sizes, parts in slices(texts):
        place, owner = pair.places(parts), np.repeat(np.arange(len(docs)), sizes)
        same = np.ones(len(docs), bool)
        same[owner[~pair.same[place]]] = False
        for k in np.flatnonzero(~same):
            out[docs[k]].same = False
        place, owner = place[same[owner]], owner[same[owner]]
        if not len(place):
            continue
        a, per_piece = pair.a.take(place)
        doc_a = np.repeat(owner, per_piece)
        b, per_piece = pair.b.take(place)
        doc_b = np.repeat(owner, per_piece)
        end_a, end_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
        x, y = overlaps(doc_a, end_a - pair.length_a[a], doc_b, end_b - pair.length_b[b])
        linked = end_a[x] == end_b[y]
        x, y = np.sort(x[linked]), np.sort(y[linked])  # links never cross

        # Both sides' ids in the order of their groups: A's tokens, then B's.
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[x], last_b[y] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        words = np.empty(len(a) + len(b), object)
        words[np.arange(len(a)) + np.r_[0, y + 1][group_a]] = pair.names[last_a, a]
        words[np.arange(len(b)) + (x + 1)[group_b]] = pair.names[2 * last_b, b]

        keys, inverse, times = np.unique((a[x] << 32) | b[y], return_inverse=True, return_counts=True)
        number = np.fromiter((index.setdefault(k, len(index)) for k in keys.tolist()), np.int64, len(keys))
        counts += [0] * (len(index) - len(counts))
        for k, n in zip(number.tolist(), times.tolist()):
            counts[k] += n
        links = number[inverse].astype(np.int32)

        edge = np.arange(len(docs) + 1)
        in_a, in_b, in_links = (np.searchsorted(d, edge) for d in (doc_a, doc_b, doc_a[x]))
        for k in np.flatnonzero(same):
            doc = out[docs[k]]
            doc.n_a += int(in_a[k + 1] - in_a[k])
            doc.n_b += int(in_b[k + 1] - in_b[k])
            doc.n_groups += int(in_links[k + 1] - in_links[k])
            doc.links.append(links[in_links[k] : in_links[k + 1]])
            doc.add_groups("".join(words[in_a[k] + in_b[k] : in_a[k + 1] + in_b[k + 1]].tolist())[:-1])
    return out


def aligned_parts(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """One row for each document with its links, and one for each block of documents
    with the id pairs that the links refer to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, piece_model)
        task, blocks, n_links = TaskContext.get().partitionId() << 32, 0, 0
        index: dict[int, int] = {}
        counts: list[int] = []
        schema = pa.schema([
            *[(c, pa.int64()) for c in ("block", "doc_id", "n_a", "n_b", "n_groups")], ("groups_sha256", pa.string()),
            ("links", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

        def pairs_of_block() -> pa.RecordBatch:
            row = {c: None for c in schema.names} | {"block": task + blocks, "pairs": list(index), "counts": counts}
            return pa.RecordBatch.from_pylist([row], schema)

        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = align(batch.column(1).to_pylist(), pair, index, counts)
                good = [d if d.same else Document() for d in found]
                links = [np.concatenate(d.links) if d.links else np.empty(0, np.int32) for d in good]
                ends = np.cumsum([0, *map(len, links)], dtype=np.int32)
                none = pa.nulls(len(good), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([
                    pa.array([task + blocks] * len(good), pa.int64()), batch.column(0),
                    *[pa.array([getattr(d, c) for d in good], pa.int64()) for c in ("n_a", "n_b", "n_groups")],
                    pa.array([d.digest.hexdigest() if d.digest else "" for d in good], pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(links))), none, none], schema=schema)
                n_links += int(ends[-1])
                if len(index) > BLOCK_PAIRS or n_links > BLOCK_LINKS:
                    yield pairs_of_block()
                    index.clear()
                    counts.clear()
                    blocks, n_links = blocks + 1, 0
        if index:
            yield pairs_of_block()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PARTS)


def corpus_alignment(docs: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """Align both tokenizers on every text and weigh the links by corpus-wide counts.

    Returns one row per row of ``docs``: tokens of either side, groups between
    common ends, links (tokens that end together), links whose id pair is the most
    frequent of its B id, the sum of the links' counts, and a digest of the groups.
    Texts that are null, empty or not reproduced by either tokenizer have no tokens:
    zeros and an empty digest.  Repeated rows and ids are aligned row by row and all
    count.  An empty table gives no rows; other columns are not read.
    ``byte_level`` and ``piece_model`` are paths on every machine.
    """
    parts = stored(aligned_parts(docs, byte_level, piece_model), "aligned-parts")
    pairs = parts.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("number", "of"))
    pairs = pairs.select("block", "number", F.col("of.pairs").alias("pair"), F.col("of.counts").alias("n"))
    totals = stored(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "pair-counts").withColumn("b", F.expr("pair & 4294967295L"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    weights = pairs.join(totals, "pair").select(F.col("block").alias("of"), "number", "total", "best")

    def weigh(rows: pa.Table, weights: pa.Table) -> pa.Table:
        number = weights["number"].to_numpy()
        total, best = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        total[number], best[number] = weights["total"].to_numpy(), weights["best"].to_numpy()
        links = rows["links"].combine_chunks()
        ends, flat = np.r_[0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))], links.flatten().to_numpy()
        sums = [np.diff(np.r_[0, np.cumsum(x[flat])][ends]) for x in (best, total)]
        columns = [rows["doc_id"], rows["n_a"], rows["n_b"], rows["n_groups"], np.diff(ends), *sums, rows["groups_sha256"]]
        return pa.table(columns, names=[c.split()[0] for c in RESULT.split(", ")])

    rows = parts.where("pairs is null").drop("pairs", "counts")
    return rows.groupBy("block").cogroup(weights.groupBy("of")).applyInArrow(weigh, RESULT)
