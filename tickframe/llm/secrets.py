"""Secret scans: fixed patterns, and random-looking strings found by character models.

Two Markov models give the probability of each character after the one before
it: one for random strings such as keys, one for ordinary identifiers.  Both are
counted from labelled samples.  A string is reported if the logarithm of its
likelihood ratio favours the random model by a wide margin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: The longest run of these characters is the match, so a least length in the pattern drops short runs only.
ACCESS, HEX = r"AKIA[A-Z0-9]{16,}", r"[0-9a-f]{24,}"
#: Strings that the models judge, and those that count as ordinary identifiers in training.
CANDIDATE, IDENTIFIER = r"[A-Za-z0-9+/_=-]{12,}", r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{8,}(?![A-Za-z0-9+/_=-])"
#: Shorter strings need two letters to be judged: card and order numbers or times look as random as keys.
LONG, LETTERS = 20, r"[A-Za-z][^A-Za-z]*[A-Za-z]"
KINDS = ["assign", "access", "hex", "random"]
#: Log-likelihood ratio from which a string counts as random.
MARGIN = 15.0
ASCII = 128


def spans(text: Column, pattern: str, kind: str, found: Column, valid: Column | None = None) -> Column:
    """The matches of ``pattern`` as an array of ``start, kind, end``.

    ``found`` holds the matches, and ``valid`` an array of booleans, one for each
    match, that tells which ones count.  The pieces between matches and the matches
    themselves take turns in the text, so their lengths add up to each match's place.
    A text is cut into its pieces only if a match counts.
    """
    before = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    length = F.transform(found, lambda x: F.length(x))
    any_valid = F.size(found) > 0 if valid is None else F.array_contains(valid, True)
    valid = F.transform(found, lambda x: F.lit(True)) if valid is None else valid
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(state: Column, row: Column) -> Column:
        first = state["at"] + row["before"]
        last = first + row["length"]
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), last.alias("end"))
        return F.struct(last.alias("at"), F.when(row["valid"], F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    rows = F.arrays_zip(F.slice(before, F.lit(1), F.size(found)).alias("before"), length.alias("length"), valid.alias("valid"))
    return F.when(any_valid, F.aggregate(rows, start, step, lambda s: s["out"])).otherwise(none)


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(token, secret)`` from texts: values that the fixed patterns find are secrets,
    unbroken runs of letters are ordinary identifiers."""
    secret = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(g)) for p, g in ((ASSIGN, 2), (ACCESS, 0), (HEX, 0))])
    kinds = F.array(F.struct(secret.alias("tokens"), F.lit(True).alias("secret")),
                    F.struct(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)).alias("tokens"), F.lit(False).alias("secret")))
    return docs.select(F.explode(kinds).alias("of")).select(F.explode("of.tokens").alias("token"), "of.secret")


def log_ratios(samples: DataFrame) -> list[float]:
    """For each pair of ASCII characters, how much more likely the second follows the
    first in random strings than in identifiers, as a logarithm.

    Counts start at a half, so unseen pairs have a defined ratio; without samples all
    ratios are 0.  The driver receives at most one row per pair.
    """
    tokens = samples.where(F.length("token") > 1).groupBy("token", "secret").count()
    pairs = tokens.select("secret", "count", "token", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("i"))
    code = F.ascii(F.expr("substring(token, i, 1)")) * ASCII + F.ascii(F.expr("substring(token, i + 1, 1)"))
    rows = pairs.groupBy(code.alias("pair")).agg(F.sum(F.when(F.col("secret"), F.col("count")).otherwise(0)).alias("secret"),
                                                F.sum(F.when(F.col("secret"), F.lit(0)).otherwise(F.col("count"))).alias("plain")).collect()
    counts = [[0.5] * ASCII**2 for _ in range(2)]
    for r in rows:
        if 0 <= r["pair"] < ASCII**2:
            counts[0][r["pair"]] += r["secret"]
            counts[1][r["pair"]] += r["plain"]
    import math

    out = []
    for a in range(ASCII):
        own = [c[a * ASCII : (a + 1) * ASCII] for c in counts]
        base = math.log(sum(own[1])) - math.log(sum(own[0]))
        out += [math.log(s) - math.log(p) + base for s, p in zip(*own)]
    return out


def random_strings(found: Column, ratios: list[float]) -> Column:
    """For each string, whether the random model explains it better by ``MARGIN``."""
    # One string literal that the optimizer turns into an array once.
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def ratio(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"), F.slice(codes, F.lit(2), F.size(codes) - 1).alias("b"))
        return F.aggregate(pairs, F.lit(0.0), lambda sofar, p: sofar + F.get(table, p["a"] * ASCII + p["b"]))

    return F.transform(found, lambda t: ((F.length(t) >= LONG) | t.rlike(LETTERS)) & (ratio(t) >= MARGIN))


def listed(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Per document the secrets in its whole text.

    Returns ``doc_id``, the number of spans of each fixed pattern, ``base_sha256``
    over those, ``spans`` with all of them and ``n_random``.  Places count
    characters; the end is exclusive.  Random strings that touch a fixed pattern's
    span are left out.  Null texts count as empty, repeated rows are scanned
    alike and an empty table gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    # Matches are columns of their own, since array functions search a text anew at each use of an expression.
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE)))
    rows = rows.select("doc_id", "text", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in patterns.items()])
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 6)
    valid = {"assign": F.when(F.size("assign") > 0, long_enough), "random": random_strings(F.col("random"), ratios)}
    rows = rows.withColumns({f"{k}_valid": v for k, v in valid.items()})
    rows = rows.select("doc_id", *[spans(text, p, k, F.col(k), F.col(f"{k}_valid") if k in valid else None).alias(k) for k, p in patterns.items()])
    rows = rows.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    rows = rows.withColumn("random", F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"]))))
    return rows.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "random"))).alias("spans"), F.size("random").cast("long").alias("n_random"),
    )


def secret_spans(docs: DataFrame) -> DataFrame:
    """``scan`` with models trained on the documents' own labelled strings."""
    return scan(docs, log_ratios(labelled_samples(docs)))
