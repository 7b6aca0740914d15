"""Text quality from a byte-level convolutional network in numpy.

Learned filters slide over the bytes of a whole text.  Overlapping chunks keep
each filter's highest response; the mean and the maximum over all chunks give one
probability.  Bytes enter as one-hot vectors, so a filter is a table of weights
by position and byte, and a response is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes a filter sees, filters, and half a chunk: chunks of 512 bytes start every 256.
WIDTH, FILTERS, HALF = 6, 16, 256
#: Labelled texts the network is fitted on at most, and half-chunks from which on no further text is added.
SAMPLE_ROWS, SAMPLE_HALVES = 4000, 200_000
EPOCHS, BATCH, RATE = 12, 32, 0.01
#: Half-chunks whose responses are held at once.
BLOCK = 128


@dataclass
class Network:
    """Weights: filters by position and byte, then one layer over the pooled responses."""

    table: np.ndarray  # WIDTH x 256 x FILTERS
    bias: np.ndarray  # FILTERS
    top: np.ndarray  # 2 * FILTERS, for mean and maximum over chunks
    level: np.ndarray  # 1


def halves(text: bytes) -> np.ndarray:
    """The text's half-chunks, each with the bytes a filter at its end still sees."""
    n = max(1, -(-len(text) // HALF))
    raw = np.zeros(n * HALF + WIDTH - 1, np.uint8)
    raw[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(raw, HALF + WIDTH - 1)[::HALF]


def responses(net: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest response of each filter in each half-chunk, and where it lies."""
    best, at = [], []
    for i in range(0, len(rows), BLOCK):
        part = rows[i : i + BLOCK]
        total = net.table[0].take(part[:, :HALF], axis=0)
        for j in range(1, WIDTH):
            total += net.table[j].take(part[:, j : j + HALF], axis=0)
        place = total.argmax(axis=1)
        best.append(np.take_along_axis(total, place[:, None], 1)[:, 0])
        at.append(place)
    return np.concatenate(best), np.concatenate(at)


def highest(net: Network, rows: np.ndarray) -> np.ndarray:
    """``responses`` without the places."""
    out = np.empty((len(rows), FILTERS), np.float32)
    for i in range(0, len(rows), BLOCK):
        part = rows[i : i + BLOCK]
        total = net.table[0].take(part[:, :HALF], axis=0)
        for j in range(1, WIDTH):
            total += net.table[j].take(part[:, j : j + HALF], axis=0)
        out[i : i + BLOCK] = total.max(axis=1)
    return out


def pooled(best: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text the mean and maximum over its chunks; ``first`` marks each text's start."""
    chunk = best.copy()
    last = np.r_[first[1:], len(best)] - 1
    inner = np.ones(len(best), bool)
    inner[last] = False
    at = np.flatnonzero(inner)
    chunk[at] = np.maximum(best[at], best[at + 1])
    counts = np.diff(np.r_[first, len(best)])[:, None]
    return np.hstack([np.add.reduceat(chunk, first) / counts, np.maximum.reduceat(chunk, first)])


def scores(net: Network, texts: list[bytes]) -> np.ndarray:
    """Probability of label 1 for each whole text; an empty text is one blank chunk."""
    rows = [halves(t) for t in texts]
    first = np.cumsum([0, *map(len, rows)])[:-1]
    values = np.maximum(highest(net, np.concatenate(rows)) + net.bias, 0)
    return 1 / (1 + np.exp(-np.clip(pooled(values, first) @ net.top + net.level, -30, 30)))


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Network:
    """Fit the network to half-chunks of labelled texts by Adam on the log loss.

    Both labels weigh alike in total.  Only the place of a filter's highest
    response passes a gradient, so a step touches few table entries.
    """
    random = np.random.default_rng(seed)
    net = Network((random.normal(0, 0.1, (WIDTH, 256, FILTERS))).astype(np.float32), np.zeros(FILTERS, np.float32),
                  random.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))
    parts = [net.table, net.bias, net.top, net.level]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    step = 0
    for epoch in range(EPOCHS):
        order = random.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            chosen = order[i : i + BATCH]
            rows = np.concatenate([texts[k] for k in chosen])
            counts = np.array([len(texts[k]) for k in chosen])
            first = np.cumsum(np.r_[0, counts])[:-1]
            best, place = responses(net, rows)
            values = np.maximum(best + net.bias, 0)
            features = pooled(values, first)
            chance = 1 / (1 + np.exp(-np.clip(features @ net.top + net.level, -30, 30)))
            error = ((chance - labels[chosen]) * weight[chosen] / len(chosen)).astype(np.float32)
            # Back through the pools: each chunk's maximum, then each text's mean and maximum.
            owner = np.repeat(np.arange(len(chosen)), counts)
            chunk, source = values.copy(), np.repeat(np.arange(len(values))[:, None], FILTERS, 1)
            inner = np.flatnonzero(owner[:-1] == owner[1:])
            later = values[inner + 1] > values[inner]
            chunk[inner] = np.maximum(values[inner], values[inner + 1])
            source[inner] += later
            flow = error[owner, None] * (net.top[:FILTERS] / counts[owner, None] + net.top[FILTERS:] * (chunk == features[owner, FILTERS:]))
            back = np.zeros_like(values)
            np.add.at(back, (source, np.arange(FILTERS)[None]), flow)
            back *= values > 0
            table = np.zeros_like(net.table)
            r, f = np.nonzero(back)
            for j in range(WIDTH):
                np.add.at(table[j], (rows[r, place[r, f] + j], f), back[r, f])
            slopes = [table, back.sum(axis=0), features.T @ error + 1e-4 * net.top, error.sum(keepdims=True)]
            step += 1
            rate = RATE * (1 - epoch / EPOCHS) + 1e-3
            for p, g, (m, v) in zip(parts, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, label, number`` of at most ``SAMPLE_ROWS`` labelled documents, spread by the hash of their ids.

    The sample is chosen by ids and lengths alone; only then are its texts read.
    """
    known = labels.where("doc_id is not null and label is not null")
    ids = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_ROWS)
    sizes = docs.select("doc_id", F.greatest(F.ceil(F.octet_length("text") / HALF), F.lit(1)).alias("halves")).join(F.broadcast(ids), "doc_id")
    sizes = sizes.groupBy("doc_id", "label").agg(F.sum("halves").alias("halves")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_ROWS)
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "label")
    sizes = sizes.withColumn("number", F.row_number().over(order)).withColumn("upto", F.sum("halves").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    chosen = sizes.where(F.col("upto") - F.col("halves") < SAMPLE_HALVES).select("doc_id", "label", "number")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label", "number")


def fit_on(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on a sample of the documents that ``labels (doc_id, label)`` names.

    Texts are learned from whole, as they are scored.  Where they are long, fewer
    are taken: the driver receives about 50 MB and the rest of the last text at
    most.  Rows with a null id or label are left out, and null texts count as empty.
    """
    size = HALF + WIDTH - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [halves(value.as_py() or b"").tobytes() for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1), batch.column(2)], ["halves", "label", "number"])

    got = sampled(docs, labels.select("doc_id", F.col("label").cast("int").alias("label"))).mapInArrow(cut, "halves binary, label int, number int").toPandas()
    got = got.sort_values(["number", "halves"])
    texts = [np.frombuffer(x, np.uint8).reshape(-1, size) for x in got["halves"]]
    return fit(texts, got["label"].to_numpy())


def with_scores(docs: DataFrame, net: Network, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the probability of label 1 for each whole text.

    Null texts count as empty.  Equal texts get equal scores; an empty table stays
    empty, and an existing column ``name`` is replaced.
    """

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        texts = [v or b"" for v in values]
        return pd.Series(np.concatenate([scores(net, texts[i : i + 32]) for i in range(0, len(texts), 32)]) if texts else [], dtype="float64")

    return docs.withColumn(name, score(F.coalesce(F.col(text).cast("binary"), F.lit(b""))))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a network fitted on labelled ones.

    A third of the documents, those whose ``crc32(doc_id)`` leaves 1 when divided
    by 3, is held out: their labels are never read, so the network can be judged on them.
    Null texts are scored as empty ones, repeated rows alike.  Without any label all
    scores come from the network's random start.  An empty table gives no rows.
    """
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.where(~held).select("doc_id", F.col("quality").alias("label"))
    net = fit_on(docs, known)
    scored = with_scores(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
