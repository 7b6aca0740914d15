"""Quality rules: robust multivariate outliers among the texts of a language and source.

Every text becomes a short vector of transformed statistics.  For each language
and source, the minimum-covariance-determinant estimate takes mean and
covariance from the most compact part of the texts, so that junk cannot shift
what counts as usual.  A text whose Mahalanobis distance from its group is
beyond a fixed bound is rejected.

The estimate is found with concentration steps: measure all texts by the present
mean and covariance, take the closest ones, estimate anew.  Each step is one
aggregate per group over a histogram of distances, whose bins hold the sums from
which mean and covariance follow, so no group's rows ever meet in one task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

SYMBOLS = b"#*$%&|<>"
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Transformed statistics, each with the spread below which differences mean nothing.
#: The floor keeps a statistic that most texts of a group share from rejecting all others.
FEATURES = {"word_length": 0.08, "symbols": 0.05, "repeats": 0.15, "lines": 0.15, "capitals": 0.08, "marks": 0.08, "short_words": 0.08}
#: Smallest group with an estimate of its own, share of texts that an estimate rests on,
#: concentration steps, bins of distance.
LEAST_GROUP, CORE, STEPS, BINS = 200, 0.75, 6, 256
#: Squared distance per feature beyond which a text is rejected.  Texts are far from
#: normally distributed, so the bound is wide: junk lies at many times this distance.
BOUND = 10.0


def text_statistics(text: bytes) -> tuple:
    """The base counts of one text and its features (see ``FEATURES``)."""
    words = text.split()  # bytes split at ASCII white space only
    n = len(words)
    marks = text.count(b"!") + text.count(b"?") + text.count(b",") + text.count(b".") + text.count(b";") + text.count(b":")
    solid = b"".join(words)
    chars = len(solid.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [x for x in text.split(b"\n") if x.split()]
    repeated = repeated_words(words)
    m, c = max(n, 1), max(chars, 1)
    capitals = len(solid) - len(solid.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    short = sum(len(w) <= 3 for w in words)
    features = (np.log(c / m), (symbols / m) ** 0.5, (repeated / m) ** 0.5, ((len(lines) - len(set(lines))) / max(len(lines), 1)) ** 0.5,
                (capitals / c) ** 0.5, (marks / m) ** 0.5, (short / m) ** 0.5)
    return (n, chars, symbols, len(lines) - len(set(lines)), repeated, *map(float, features))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero([often[w] > 1 for w in windows])
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``quality`` of all statistics of ``text``."""
    kind = pa.struct([(x, pa.int64()) for x in BASE] + [(x, pa.float64()) for x in FEATURES])
    names = [f.name for f in kind]

    @F.pandas_udf(", ".join([f"{x} long" for x in BASE] + [f"{x} double" for x in FEATURES]))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t or b"") for t in texts], columns=names)

    return docs.withColumn("quality", statistics(F.coalesce(F.col(text).cast("binary"), F.lit(b""))))


def base_failed() -> Column:
    """Texts under 50 words, and those with over half their words in repeated windows."""
    return (F.col("quality.n_words") < 50) | (100 * F.col("quality.n_repeat_words") > 50 * F.col("quality.n_words"))


def grouped(rows: DataFrame, lang: str, source: str) -> DataFrame:
    """``rows`` with the group that judges them: language and source if that group
    is large enough, else the language's other small groups, else all the rest."""
    own = F.concat_ws("\x1f", F.lit("s"), F.coalesce(F.col(lang), F.lit("\x1e")), F.coalesce(F.col(source), F.lit("\x1e")))
    wider = F.concat_ws("\x1f", F.lit("l"), F.coalesce(F.col(lang), F.lit("\x1e")))
    rows = rows.withColumns({"own": own, "wider": wider})
    sizes = rows.where(~F.col("failed")).groupBy("own", "wider").count()
    small = sizes.where(F.col("count") < LEAST_GROUP).groupBy("wider").agg(F.sum("count").alias("rest"))
    chosen = sizes.join(small, "wider", "left").select("own", F.when(F.col("count") >= LEAST_GROUP, F.col("own")).when(
        F.col("rest") >= LEAST_GROUP, F.col("wider")).otherwise(F.lit("all")).alias("group"))
    return rows.join(stored(chosen, "quality-groups"), "own", "left").withColumn("group", F.coalesce("group", F.lit("all"))).drop("own", "wider")


def distance(mean: str, inverse: str) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the inverse covariance row by row."""
    p = len(FEATURES)
    gaps = [F.col(f"quality.{x}") - F.get(mean, F.lit(i)) for i, x in enumerate(FEATURES)]
    return sum(gaps[i] * gaps[j] * F.get(inverse, F.lit(i * p + j)) for i in range(p) for j in range(p))


def concentrated(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """Mean and inverse covariance of a group's closest texts, from its bins of distance."""
    p = len(FEATURES)
    bins = bins.sort_values("bin")
    n = bins["n"].to_numpy(float)
    sums = np.array(bins["sums"].tolist(), float)
    want = CORE * n.sum()
    part = np.clip((want - (np.cumsum(n) - n)) / n, 0, 1)  # the last bin counts in part
    total = (part * n).sum()
    first, second = part @ sums[:, :p] / total, np.zeros((p, p))
    second[np.triu_indices(p)] = part @ sums[:, p:] / total
    second = second + np.triu(second, 1).T
    covariance = second - np.outer(first, first) + np.diag(np.square(list(FEATURES.values())))
    return pd.DataFrame({"group": [key[0]], "mean": [first.tolist()], "inverse": [np.linalg.inv(covariance).ravel().tolist()]})


def robust_estimates(rows: DataFrame) -> DataFrame:
    """One row per group with the mean and inverse covariance of its compact part."""
    p = len(FEATURES)
    good = rows.where(~F.col("failed"))
    centre = F.array(*[F.percentile_approx(f"quality.{x}", 0.5, 1000) for x in FEATURES])
    start = [1 / f**2 if i == j else 0.0 for i, f in enumerate(FEATURES.values()) for j in range(p)]
    state = stored(good.groupBy("group").agg(centre.alias("mean")).withColumn("inverse", F.array(*map(F.lit, start))), "quality-estimates")
    values = [F.col(f"quality.{x}") for x in FEATURES]
    products = [values[i] * values[j] for i in range(p) for j in range(i, p)]
    for _ in range(STEPS):
        near = good.join(state, "group").withColumn("d", distance("mean", "inverse"))
        # Bins of equal ratio: fine where most texts lie, coarse far out.
        place = F.floor(16 * F.log2(1 + 16 * F.greatest("d", F.lit(0.0)))).cast("int")
        bins = near.groupBy("group", F.least(place, F.lit(BINS)).alias("bin")).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in values + products]).alias("sums")
        )
        state = stored(bins.groupBy("group").applyInPandas(concentrated, state.schema), "quality-estimates")
    return state


def judged(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``docs`` with ``quality`` (statistics), ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is per feature, so 1 is usual.  Null texts count as empty and
    fail for having no words.  Null languages and sources form groups of their
    own.  Groups under 200 usable texts are judged with others of their language,
    or else with all such texts; if even those are few, the floors of spread keep
    the estimate wide.  Repeated rows are judged alike; an empty table stays empty.
    """
    return judge(with_statistics(docs, text), lang, source)


def verdicts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per document its base counts, distance and verdict (see ``judged``), without the text."""
    rows = with_statistics(docs, text).select("doc_id", lang, source, "quality")
    return judge(rows, lang, source).select("doc_id", *[f"quality.{x}" for x in BASE], "base_failed", "kept", "distance")


def judge(rows: DataFrame, lang: str, source: str) -> DataFrame:
    """Verdicts on rows that already have their statistics."""
    rows = stored(rows.withColumn("failed", base_failed()), "quality-statistics")
    rows = grouped(rows, lang, source)
    far = distance("mean", "inverse") / len(FEATURES)
    found = rows.join(robust_estimates(rows), "group", "left").withColumn("distance", far)
    kept = ~F.col("failed") & (F.coalesce("distance", F.lit(0.0)) <= BOUND)
    return found.withColumn("kept", kept).withColumnRenamed("failed", "base_failed").drop("group", "mean", "inverse")
