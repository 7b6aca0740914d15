"""Pairwise Pearson correlation of daily returns between symbols.

Every pair of symbols needs sums over the dates on which both have a return:
count, sum of each side, sum of squares of each side and the cross product.
Stacked as a (dates x symbols) matrix with a 0/1 mask of present values, all
six are matrix products (``M'M``, ``X'M``, ``M'X``, ``(X*X)'M``, ``M'(X*X)``,
``X'X``).  Each symbol's returns become one row of two arrays.  The symbols are
hashed into blocks, and every row is sent once to each pair of blocks that its
own is part of, where small dense matrices are multiplied.

There are ``BLOCKS`` blocks however many symbols there are, so the rows sent grow
in proportion to the returns; only past ``block_size`` symbols a block are there
more.  A task holds (dates x 2 blocks) values, bounded by the calendar and the
block size, and no per-date pair of symbols is ever materialised as a row.

Values are shifted by each symbol's own mean before the products, which keeps
the one-pass variance formula accurate; a side whose variance over the common
dates is zero (to rounding) gives a NULL correlation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "symbol_a string, symbol_b string, n_common long, correlation double"

#: Relative size below which a variance over the common dates counts as zero.
ZERO_VARIANCE = 1e-10
#: Blocks of symbols, unless these would be larger than the block size.
BLOCKS = 16
#: Symbols of one block that are compared with the other block at once.
STRIP = 256


def _dense(days: pa.ListArray, values: pa.ListArray, first: int, n_days: int) -> tuple[np.ndarray, np.ndarray]:
    """(dates x symbols) matrices of the values less their symbol's mean, and of 1 where there is one."""
    sizes = days.value_lengths().to_numpy()
    day, value, column = days.flatten().to_numpy() - first, values.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
    x, m = np.zeros((n_days, len(sizes))), np.zeros((n_days, len(sizes)))
    x[day, column] = value - (np.bincount(column, value, len(sizes)) / sizes)[column]
    m[day, column] = 1.0
    return x, m


def _pairs(group: pa.Table, min_common: int) -> Iterator[pa.RecordBatch]:
    """Correlations between two blocks of symbols, or within one."""
    group = group.sort_by("symbol").combine_chunks()
    names, days, values = (group.column(c).combine_chunks() for c in ("symbol", "days", "xs"))
    block = group.column("block").to_numpy()
    first = days.flatten().to_numpy().min()
    n_days = int(days.flatten().to_numpy().max() - first) + 1
    of_a, of_b = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    xb, mb = _dense(days.take(pa.array(of_b)), values.take(pa.array(of_b)), first, n_days)
    xxb = xb * xb
    for at in range(0, len(of_a), STRIP):
        strip = of_a[at : at + STRIP]
        xa, ma = _dense(days.take(pa.array(strip)), values.take(pa.array(strip)), first, n_days)
        n = ma.T @ mb
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_a, mean_b = xa.T @ mb / n, ma.T @ xb / n
            square_a, square_b = (xa * xa).T @ mb / n, ma.T @ xxb / n
            var_a, var_b = square_a - mean_a * mean_a, square_b - mean_b * mean_b
            correlation = (xa.T @ xb / n - mean_a * mean_b) / np.sqrt(var_a * var_b)
            flat = (var_a <= ZERO_VARIANCE * square_a) | (var_b <= ZERO_VARIANCE * square_b)
        wanted = np.rint(n) >= max(min_common, 1)
        if block.min() == block.max():
            wanted &= strip[:, None] < of_b[None, :]
        i, j = np.nonzero(wanted)
        value, a, b = correlation[i, j], strip[i], of_b[j]
        missing = flat[i, j] | ~np.isfinite(value)
        columns = [
            names.take(pa.array(np.minimum(a, b))),  # rows are sorted by symbol
            names.take(pa.array(np.maximum(a, b))),
            pa.array(np.rint(n[i, j]).astype(np.int64)),
            pa.array(np.clip(value, -1.0, 1.0), mask=missing),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["symbol_a", "symbol_b", "n_common", "correlation"])


def block_count(n_symbols: int, block_size: int) -> int:
    """Blocks that the symbols are dealt to; each symbol's returns are sent as often."""
    return max(BLOCKS, -(-n_symbols // block_size))


def return_correlation(returns: DataFrame, min_common: int = 60, block_size: int = 2048, n_symbols: int | None = None) -> DataFrame:
    """Correlation of every symbol pair (``symbol_a < symbol_b``) with at least
    ``min_common`` dates on which both have a non-NULL return.

    ``returns`` holds ``symbol``, ``session_date`` and ``x`` with one row per
    (symbol, session_date).  ``n_symbols``, about how many symbols it has, is counted
    if it is not given; results do not depend on it.
    """
    if n_symbols is None:
        n_symbols = returns.select("symbol").distinct().count()
    n_blocks = block_count(n_symbols, block_size)
    present = returns.filter(F.col("x").isNotNull() & ~F.isnan("x"))
    series = present.groupBy("symbol").agg(F.collect_list(F.struct(F.unix_date("session_date").alias("day"), "x")).alias("s"))
    series = series.select("symbol", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int").alias("block"), F.col("s.day").alias("days"), F.col("s.x").alias("xs"))
    other = series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    sent = other.select("*", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))

    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches))
        both = len(set(group.column("block").to_pylist())) == 2
        if both or group.column("block")[0].as_py() == group.column("other")[0].as_py():
            yield from _pairs(group, min_common)

    return sent.groupBy("block_a", "block_b").applyInArrow(correlate, RESULT_SCHEMA)
