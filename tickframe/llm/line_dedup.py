"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from the rarest in the corpus to the most
common.  Two sets of the wanted similarity must share a word within a short
prefix of that order, so only lines with a common prefix word are compared.
Pairs whose sizes differ too much, or whose shared word lies too far back for
enough common words to follow, are dropped, as are those whose sketches of 128
bits differ in more places than their words may.  Near copies share many words of
their prefixes; a pair is compared where a run of shared words begins, not at each.

Lines with equal sets are joined by digest first.  Most lines of a group of near
copies match the earlier line whose sketch is closest, so that comparison comes
first; only lines without a match are then compared with everything else they
share a word with.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.near_dedup import WordHashes
from tickframe.llm.storage import stored

#: Word frequencies are counted in this many buckets, a table of two megabytes.  Sharing a
#: bucket only makes a word look more common; any fixed order gives the same matches.
BUCKETS = 1 << 20
#: Words that are sorted at a time.
CHUNK = 200_000
#: Words that occur more often than this are looked up together with a second word.
COMMON = 1_000
#: The part of a key that names its word or words.
KEY = (1 << 48) - 1
#: Places in the filters that pick the lines and the keys to compare.
FILTER_BITS = 1 << 25

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Iterable[bytes], n: int, hashes: WordHashes) -> np.ndarray:
    """The 64-bit hashes of ``n`` words."""
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, n)


def word_frequencies(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash bucket occur in all texts, at most 65,535."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or b"").lower().split()
                if len(words) > BUCKETS // 8:
                    total += np.bincount((word_hashes(words, len(words), hashes) % BUCKETS).astype(np.int64), minlength=BUCKETS)
                else:
                    np.add.at(total, (word_hashes(words, len(words), hashes) % BUCKETS).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.least(F.sum("n"), F.lit(65_535)).cast("int").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.uint16)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def chunk_sets(lines: list[tuple[int, int, list[bytes]]], often: np.ndarray, hashes: WordHashes, percent: int) -> pa.RecordBatch:
    """The rows of ``line_sets`` for some lines, given as ``(doc_id, line_no, words)``.

    The words of all lines lie in one array.  A word is a number with its frequency
    in the highest 16 bits and its hash below, so that sorting puts rare words first.
    """
    counts = np.array([len(words) for _, _, words in lines])
    found = word_hashes(chain.from_iterable(words for _, _, words in lines), int(counts.sum()), hashes)
    found = (often[(found % BUCKETS).astype(np.int64)].astype(np.uint64) << np.uint64(48)) | (found >> np.uint64(16))
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        found[start:end].sort()
    of = np.repeat(np.arange(len(lines)), counts)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    found, of = found[new], of[new]

    used, starts, sizes = np.unique(of, return_index=True, return_counts=True)
    raw = memoryview(found.tobytes())
    digests = [xxhash.xxh3_64_intdigest(raw[8 * s : 8 * e]) - (1 << 63) for s, e in zip(starts.tolist(), (starts + sizes).tolist())]
    flip = np.uint64(1) << (found & np.uint64(63))
    upper = found & np.uint64(64) > 0
    bits = [np.bitwise_xor.reduceat(np.where(half, flip, np.uint64(0)), starts) if len(starts) else flip for half in (~upper, upper)]
    # Words that occur once in the corpus cannot be shared; they come first.
    line, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(found)) - np.repeat(starts, sizes)
    ahead = (at < prefix_lengths(sizes, percent)[line]) & (found >> np.uint64(48) > 1)
    ends = np.cumsum(np.bincount(line[ahead], minlength=len(used)))
    prefix = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found[ahead].view(np.int64)))
    return pa.RecordBatch.from_arrays(
        [pa.array([lines[i][0] for i in used], pa.int64()), pa.array([lines[i][1] for i in used], pa.int32()), pa.array(digests, pa.int64()),
         pa.array(sizes, pa.int32()), pa.array(bits[0].view(np.int64)), pa.array(bits[1].view(np.int64)), prefix],
        ["doc_id", "line_no", "digest", "size", "bits", "more_bits", "prefix"])


def fewest_shared(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many words a line of each size shares at least with a line that it matches."""
    return -(-percent * sizes // 100)


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of the rarest words of each line can be part of its keys.

    Lines that match share one of the first ``size - fewest_shared + 1`` words, and
    two if one more is counted.
    """
    least = fewest_shared(sizes, percent)
    # Small sets that match only equal ones need no prefix: their digests bring them together.
    alone = (least == sizes) & (100 * sizes // percent == sizes)
    return np.where(alone, 0, np.minimum(sizes - least + 2, sizes))


def prefix_keys(found: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The line number and value of every key under which lines look for matches, and what stands before it.

    ``found`` has the prefixes of all lines, ``counts`` words of each, without those
    that occur once in the corpus.  A word is a key by itself unless it is common.
    A common word is a key only together with each word that follows it in the
    prefix.  A key has the place of its first word in its highest 16 bits.

    The last value has 32 bits of the word before the key's first word, then 32 of
    the word before its second, if that is not the first.  Lines that agree in either
    share an earlier key as well.  Zero stands for no such word.
    """
    length, least = prefix_lengths(sizes, percent), fewest_shared(sizes, percent)
    line = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(found)) - np.repeat(np.cumsum(counts) - length, counts)
    ahead = at < (sizes - least + 1)[line]
    often = found >> np.uint64(48)
    single = np.flatnonzero(ahead & ((often <= COMMON) | (least[line] < 2)))
    common = np.flatnonzero(ahead & (often > COMMON))
    following = length[line[common]] - 1 - at[common]
    first = np.repeat(common, following)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(following) - following, following)
    both = (found[first] * _MIX) ^ found[second]
    value = np.concatenate([found[single], (both * _MIX) >> np.uint64(16)]) & np.uint64(KEY)
    word = np.concatenate([single, first])
    place = np.minimum(at[word], (1 << 15) - 1).astype(np.uint64) << np.uint64(48)
    previous = np.zeros(len(found), np.uint64)
    previous[1:] = np.where(line[1:] == line[:-1], found[:-1] & np.uint64(0xFFFFFFFF), np.uint64(0))
    before = previous[word] << np.uint64(32)
    before[len(single) :] |= np.where(second > first + 1, previous[second], np.uint64(0))
    return line[word], place | value, before


def line_sets(docs: DataFrame, percent: int) -> DataFrame:
    """One row per line that has words: digest, size, the words of its prefix and a sketch.

    Each word flips one of the 128 bits in ``bits`` and ``more_bits``.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(word_frequencies(docs))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, lines, n = WordHashes(), [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for no, line in enumerate((text.as_py() or b"").lower().split(b"\n")):
                    words = line.split()
                    if words:
                        lines.append((doc, no, words))
                        n += len(words)
                    if n >= CHUNK:
                        yield chunk_sets(lines, frequency.value, hashes, percent)
                        lines, n = [], 0
        if lines:
            yield chunk_sets(lines, frequency.value, hashes, percent)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        cut, "doc_id long, line_no int, digest long, size int, bits long, more_bits long, prefix array<long>")


def line_keys(sets: DataFrame, percent: int, among: DataFrame | None = None) -> DataFrame:
    """One row per line and key.  With ``among (word)``, only keys in it and a few others."""
    wanted = None
    if among is not None:
        numbers = among.select(F.col("word").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("number"))
        wanted = among.sparkSession.sparkContext.broadcast(filter_of(numbers))
    columns = ["size", "doc_id", "line_no", "bits", "more_bits"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            found, counts = prefix.flatten().to_numpy().view(np.uint64), np.diff(prefix.offsets.to_numpy())
            line, word, before = prefix_keys(found, counts, batch.column("size").to_numpy().astype(np.int64), percent)
            if wanted is not None:
                hit = passes(wanted.value, (word & np.uint64(FILTER_BITS - 1)).astype(np.int64))
                line, word, before = line[hit], word[hit], before[hit]
            rows = batch.select(columns).take(pa.array(line))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(before.view(np.int64)), *rows.columns], ["word", "before", *columns])

    return sets.select(*columns, "prefix").mapInArrow(expand, "word long, before long, size int, doc_id long, line_no int, bits long, more_bits long")


def candidates(words: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs ``(earlier, later)`` of lines that share a key and may have the wanted similarity.

    Their sizes must be close enough, enough words must be left after the shared
    one, and no more bits may differ than words may: a word that only one line has
    changes one bit at most.  A pair is left out at keys where both lines have the
    same word before, as an earlier key brings them together.

    With ``every``, a key yields all other pairs whose later line is ``open``; else
    only those of a later line and the earlier one that differs least from it among
    all that share the key.
    """
    columns = ["word", "before", "size", "doc_id", "line_no", "bits", "more_bits", "open"]

    def pairs(of: dict[str, np.ndarray], fresh: int) -> pa.RecordBatch:
        """Compare each row from ``fresh`` on with the rows before it, which are no longer."""
        key, size, doc, no = of["word"] & KEY, of["size"].astype(np.int64), of["doc_id"], of["line_no"]
        left, total = size - (of["word"] >> 48), len(key)
        sketch = [of[c].view(np.uint64) for c in ("bits", "more_bits")]  # of a negative number, bitwise_count takes the absolute value

        def sooner(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            return (doc[x] < doc[y]) | ((doc[x] == doc[y]) & (no[x] < no[y]))

        def beside(i: np.ndarray, step: int) -> Iterator[tuple[np.ndarray, ...]]:
            """Rows ``i`` with all rows after them, or before them if ``step`` is -1, that may match."""
            k = 0
            while len(i):
                k += 1
                i = i[: np.searchsorted(i, total - k)] if step > 0 else i[np.searchsorted(i, k) :]
                a, b = (i, i + k) if step > 0 else (i - k, i)
                i = i[(key[a] == key[b]) & (100 * size[a] >= percent * size[b])]
                x = i[np.searchsorted(i, fresh - k if step > 0 else fresh) :]
                y = x + k * step
                both = size[x] + size[y]
                differ = np.bitwise_count(sketch[0][x] ^ sketch[0][y]) + np.bitwise_count(sketch[1][x] ^ sketch[1][y])
                near = ((100 + percent) * np.minimum(left[x], left[y]) >= percent * both) & ((100 + percent) * differ.astype(np.int64) <= (100 - percent) * both)
                x, y, differ = x[near], y[near], differ[near]
                same, new = of["before"][x] ^ of["before"][y], np.ones(len(x), bool)
                for half in (0xFFFFFFFF, -1 << 32):
                    new &= (same & half != 0) | (of["before"][x] & half == 0)
                yield x, y, differ, new

        if every:
            found = [np.zeros((3, 0), np.int64)]
            for step in (1, -1):
                for x, y, differ, new in beside(np.flatnonzero(of["open"]), step):
                    new &= sooner(y, x)
                    found.append((y[new], x[new], differ[new]))
            early, late, differ = (np.concatenate(side) for side in zip(*found))
        else:
            best, match, first = np.full(total, 255, np.uint8), np.zeros(total, np.int64), np.zeros(total, bool)
            for a, b, differ, new in beside(np.arange(total), 1):
                ordered = sooner(a, b)
                for x, y, part in ((a, b, ordered), (b, a, ~ordered)):  # a row is the later one of a single pair in each
                    x, y, bits = x[part], y[part], differ[part]
                    better = (bits < best[y]) | ((bits == best[y]) & sooner(x, match[y]))
                    y = y[better]
                    best[y], match[y], first[y] = bits[better], x[better], new[part][better]
            late = np.flatnonzero(first)
            early, differ = match[late], best[late]
        place = [pa.StructArray.from_arrays([pa.array(doc[x]), pa.array(no[x])], ["doc_id", "line_no"]) for x in (early, late)]
        return pa.RecordBatch.from_arrays([*place, pa.array(differ.astype(np.int32))], ["earlier", "later", "differ"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting, n = None, [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                n += batch.num_rows
            if n and (batch is None or n >= max(CHUNK, 0 if kept is None else len(kept["word"]))):
                rows = pa.Table.from_batches(waiting)
                new = {c: rows[c].to_numpy() for c in columns}
                fresh = 0 if kept is None else len(kept["word"])
                rows = new if kept is None else {c: np.concatenate([kept[c], new[c]]) for c in columns}
                yield pairs(rows, fresh)
                # Only lines of the last key that are long enough can match what follows.
                stay = (rows["word"] & KEY == rows["word"][-1] & KEY) & (100 * rows["size"].astype(np.int64) >= percent * int(rows["size"][-1]))
                kept, waiting, n = {c: rows[c][stay] for c in columns}, [], 0

    key = F.col("word").bitwiseAND(F.lit(KEY))
    rows = words.select(columns).repartition(key).sortWithinPartitions(key, "size")
    place = "struct<doc_id: long, line_no: int>"
    return rows.mapInArrow(compare, f"earlier {place}, later {place}, differ int")


def line_numbers(doc: int, lines: int) -> np.ndarray:
    """Where the lines of a document stand in the filter of ``lines_at``."""
    return ((doc % (1 << 40)) * 65_599 + np.arange(lines)) % FILTER_BITS


def filter_of(numbers: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits in which those at ``number`` are set."""
    bit = F.expr("shiftleft(1L, cast(number % 64 as int))")
    wanted = numbers.groupBy(F.shiftright("number", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[wanted["word"].to_numpy()] = wanted["bits"].to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which ``numbers`` are set in a table made by ``filter_of``."""
    return (table[numbers >> 6] >> (numbers & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def lines_at(places: DataFrame, docs: DataFrame) -> DataFrame:
    """``(place, line)``: the lines at ``places``, in lower case.

    Texts are never shuffled: a filter of 4 MB picks the lines where they are read.
    It may let some others through, which later joins leave out.
    """
    number = F.pmod(F.pmod("doc_id", F.lit(1 << 40)) * 65_599 + F.col("line_no"), F.lit(FILTER_BITS))
    bits = docs.sparkSession.sparkContext.broadcast(filter_of(places.select(number.alias("number"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, lines = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                at = line_numbers(doc, text.count(b"\n") + 1)
                hits = np.flatnonzero(passes(bits.value, at))
                if len(hits):
                    own = text.lower().split(b"\n")
                    ids += [doc] * len(hits)
                    numbers += hits.tolist()
                    lines += [own[no] for no in hits]
            place = pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(numbers, pa.int32())], ["doc_id", "line_no"])
            yield pa.RecordBatch.from_arrays([place, pa.array(lines, pa.binary())], ["place", "line"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).where("doc_id is not null and text is not null")
    found = texts.mapInArrow(pick, "place struct<doc_id: long, line_no: int>, line binary")
    return stored(found.join(places.select(F.struct("doc_id", "line_no").alias("place")), "place", "left_semi"), "compared-lines")


def matching(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Places of the later lines in ``pairs (earlier, later)`` that have the wanted similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(1), batch.column(2)):
                a, b = set(x.as_py().split()), set(y.as_py().split())
                both = len(a & b)
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0]).filter(pa.array(keep, pa.bool_()))

    found = lines_at(pairs.select(F.explode(F.array("earlier", "later")).alias("place")).select("place.*").distinct(), docs)
    rows = pairs.join(found.select(F.col("place").alias("earlier"), F.col("line").alias("x")), "earlier")
    rows = rows.join(found.select(F.col("place").alias("later"), F.col("line").alias("y")), "later").select("later", "x", "y")
    return rows.mapInArrow(compare, "later struct<doc_id: long, line_no: int>").distinct()


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, line_no)`` of every line that an earlier one matches.

    Lines are ordered by ``doc_id``, then by place, counted from 0; words compare
    in lower case.  Two lines match if they share ``percent`` of their different
    words, however few those are.  Lines without words never match.  Null texts
    have no lines, and rows without a ``doc_id`` are left out.  Of rows that repeat
    one, the same lines are reported.
    """
    rows = stored(line_sets(docs.where("doc_id is not null"), percent), "line-sets")
    # Half of the sketch beside the digest keeps different lines apart at any number of lines.
    same, place = ["digest", "bits"], F.struct("doc_id", "line_no")
    first = rows.groupBy(*same).agg(F.min(F.struct("doc_id", "line_no", "size", "more_bits", "prefix")).alias("of"))
    sets = stored(first.select(*same, "of.*"), "distinct-lines")

    # Most lines of a group of near copies match the earlier line that looks most alike.
    nearest = candidates(line_keys(sets, percent).withColumn("open", F.lit(False)), percent, every=False)
    nearest = nearest.groupBy("later").agg(F.min(F.struct("differ", "earlier")).alias("best"))
    nearest = stored(nearest.select("later", F.col("best.earlier").alias("earlier")), "nearest-lines")
    matched = stored(matching(nearest.select("earlier", "later"), docs, percent), "matched-lines")

    # Those that do not are compared with all others that share a key.
    still = stored(nearest.join(matched, "later", "left_anti").select("later.*"), "open-lines")
    keys = line_keys(sets.join(still, ["doc_id", "line_no"], "left_semi"), percent)
    rest = line_keys(sets, percent, among=keys).join(still.withColumn("open", F.lit(True)), ["doc_id", "line_no"], "left")
    rest = rest.withColumn("open", F.coalesce("open", F.lit(False)))
    rest = stored(candidates(rest, percent, every=True).select("earlier", "later").distinct(), "line-pairs")
    matched = matched.unionByName(matching(rest, docs, percent)).select("later.*", F.lit(True).alias("matched"))

    firsts = sets.select(*same, "doc_id", "line_no").join(matched, ["doc_id", "line_no"], "left").select(*same, place.alias("first"), "matched")
    judged = rows.select("doc_id", "line_no", *same).join(firsts, same)
    return judged.where(F.col("matched") | (place != F.col("first"))).select("doc_id", "line_no").distinct()


def without_repeated_lines(docs: DataFrame, percent: int = 80, count: str = "n_removed") -> DataFrame:
    """``docs`` with those lines taken out of ``text`` and their number beside it, named ``count``.

    Other columns stay as they are, whatever their names; an existing ``count`` is
    replaced.  Rows without a ``doc_id`` keep all their lines.
    """
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated"))
    rows = docs.select(F.struct(*docs.columns).alias("document")).join(gone, F.col("document.doc_id") == gone["doc_id"], "left")
    text, clean = F.col("document.text"), F.col("repeated").isNull()
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("repeated", i))
    return rows.select(
        *[F.when(clean, text).otherwise(F.array_join(left, "\n")).alias("text") if c == "text" else F.col("document")[c].alias(c)
          for c in docs.columns if c != count],
        F.when(clean, 0).otherwise(F.size("repeated")).cast("long").alias(count),
    )


def line_report(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document its lines and the numbers of those that repeat earlier ones."""
    gone = repeated_lines(docs, percent).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed_lines"))
    lines = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return lines.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))
