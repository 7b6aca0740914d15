"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Among all document rates that meet
the targets, entropy balancing takes those closest to one copy each in relative
entropy.  That problem's dual is convex with one unknown per source, and its
solution is an exponential tilt: a document of ``size`` words gets the rate
``exp(tilt * size / mean size)``, held at the most copies allowed.  Newton steps
solve all sources at once.  Each step is one aggregate over the counts of
documents by source and size.  Rates are then rounded to whole copies, and the
words that rounding leaves a source off its target are made up with documents
that fit into the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Newton steps at most, and the share of its target a source may be off before rounding.
STEPS, CLOSE = 40, 1e-4
#: Rounds that make up for rounding, and hash shares in which each adds or drops copies.
REPAIRS, SHARES = 4, 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, n_docs, target``.

    Sources in code-point order, null last, take ``weights`` in turn.  They share
    ``budget`` times all words by weight, but none more than ``most`` times its
    own; what is over goes to the others by weight.  With sources ordered by
    cap over weight, the first one that stays under its cap fixes the words per
    weight for all that follow.  The result has one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)
    rows = by_source.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = rows.withColumns({
        "capped": F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)),
        "words": F.sum("source_size").over(everything),
        "place": F.row_number().over(by_cap),
    })
    rows = rows.withColumn("level", (budget * F.col("words") - F.col("capped")) / F.col("open"))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("place"))).over(everything)
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return rows.select("source", "source_size", "n_docs", target.alias("target"))


def tilted(tilt: Column, size: Column, mean: Column, most: float) -> Column:
    """A document's rate: the exponential tilt, at most ``most`` copies."""
    return F.when(size == 0, F.lit(1.0)).otherwise(F.least(F.lit(float(most)), F.exp(F.least(tilt * size / mean, F.lit(50.0)))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``targets`` with the ``tilt`` at which each source's rates meet its target.

    A source's words grow with its tilt, so every step also narrows the interval
    that holds the solution; a Newton step that leaves it is replaced by the middle.
    """
    histogram = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes-by-source")
    state = stored(targets.withColumns({
        "mean": F.greatest(F.col("source_size") / F.greatest(F.col("n_docs"), F.lit(1)), F.lit(1.0)),
        # A source at its cap is taken whole; no finite tilt reaches that for its shortest texts.
        "tilt": F.when(F.col("target") >= most * F.col("source_size"), F.lit(1e12)).otherwise(F.lit(0.0)), "low": F.lit(-60.0), "high": F.lit(60.0), "off": F.lit(1.0),
    }), "tilts")
    for _ in range(STEPS):
        rate = tilted(F.col("tilt"), F.col("size"), F.col("mean"), most)
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, words * F.col("size") / F.col("mean")).otherwise(0.0)
        small = state.select(F.col("source").alias("of"), "tilt", "mean")
        sums = histogram.join(small, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(
            F.sum(words).alias("got"), F.sum(slope).alias("slope")
        )
        gap = F.col("target") - F.coalesce(F.col("got"), F.lit(0.0))
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + gap / F.col("slope")
        middle = (low + high) / 2
        off = F.abs(gap) / F.greatest(F.col("target"), F.lit(1.0))
        moved = F.when(off <= CLOSE, F.col("tilt")).when((F.col("slope") > 0) & (newton > low) & (newton < high), newton).otherwise(middle)
        state = stored(state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "n_docs", "target", "mean",
            moved.alias("tilt"), low.alias("low"), high.alias("high"), off.alias("off"),
        ), "tilts")
        if not state.where(F.col("off") > CLOSE).where(F.col("high") - F.col("low") > 1e-9).limit(1).count():
            break
    return state.select("source", "source_size", "target", "mean", "tilt")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, most: int = 2) -> DataFrame:
    """How often a mix with the wanted source weights takes each document.

    Returns one row per input row: ``doc_id, size, source_size, target, taken,
    rate, copies``.  ``size`` counts the words of the whole text, ``taken`` is
    ``copies * size`` and no document is taken more than ``most`` times.  A null
    source is a source of its own.  Null and empty texts have no words, are kept
    once and change no total.  Rows that repeat a key count as documents of their
    own but are rounded alike.  An empty table gives no rows.  Reruns over the
    same rows give the same copies.
    """
    words = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), words.alias("size")), "document-sizes")
    tilts = solve_tilts(sizes, source_targets(sizes, weights, budget, most), most)

    def shared(seed: int, n: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(n))

    whole, chance = F.floor("rate"), shared(-1, 1 << 40) / float(1 << 40)
    first = F.when(F.col("size") == 0, F.lit(1)).otherwise(whole + (chance < F.col("rate") - whole).cast("long"))
    rated = beside(sizes, tilts).withColumn("rate", tilted(F.col("tilt"), F.col("size"), F.col("mean"), most))
    rows = stored(rated.select("doc_id", "source", "size", "source_size", "target", "rate", first.alias("copies")), "copies")

    # A copy more (or less, where a source has too many words) for documents that fit in its gap.
    gap, taken = F.col("gap"), F.sum(F.col("copies") * F.col("size"))
    room = F.when(gap > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    fits = (F.col("size") > 0) & (F.col("size") <= F.abs(gap)) & room
    for k in range(REPAIRS):
        gaps = stored(rows.groupBy("source").agg((F.first("target") - taken).alias("gap")), "gaps")
        by_share = beside(rows, gaps).groupBy("source", shared(k, SHARES).alias("share")).agg(
            F.sum(F.when(fits, F.col("size")).otherwise(F.lit(0))).alias("words"), F.first("gap").alias("gap")
        )
        # As many hash shares of those documents as stay within the gap.
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("share"))
        change = by_share.withColumn("over", upto > F.abs(gap)).groupBy("source").agg(
            F.first("gap").alias("gap"), F.coalesce(F.min(F.when(F.col("over"), F.col("share"))), F.lit(SHARES)).alias("below")
        )
        more = F.when(fits & (shared(k, SHARES) < F.col("below")), F.signum(gap).cast("long")).otherwise(F.lit(0))
        rows = stored(beside(rows, stored(change, "gaps")).withColumn("copies", F.col("copies") + more).select(rows.columns), "copies")
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies")


def beside(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Each document beside its source's row; a null source has a row too."""
    own = by_source.withColumnRenamed("source", "of")
    return rows.join(own, F.col("source").eqNullSafe(F.col("of"))).drop("of")
