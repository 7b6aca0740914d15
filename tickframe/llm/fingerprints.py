"""Document fingerprints by consistent weighted sampling.

A text is a bag of words with their counts as weights.  For each of the
fingerprint's places every word draws two gamma variates and a shift, fixed by
hash, and its weight moves along a grid that they define.  The place keeps the
smallest resulting value.  Two texts then agree at a place with a probability
equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

#: Places of a fingerprint: the likeness has a standard error of 0.09 at most.
PLACES = 32
#: Characters of text that one task takes.  It holds about 100 bytes for each while it counts words.
TASK_CHARS = 4 << 20
BLANK = r"[\x20\x09-\x0D]+"


def samples(bags: DataFrame, keys: list[str]) -> DataFrame:
    """One row per bag of ``(term, log_weight)`` rows, with the smallest value of each place.

    A gamma variate of shape 2 is minus the logarithm of a product of two uniform
    ones, whose 32 bits each come from a hash of the term and the place.
    """
    half = F.lit((1 << 32) - 1)

    def product(bits: Column) -> Column:
        low, high = bits.bitwiseAND(half), F.shiftrightunsigned(bits, 32)
        return (low + 0.5) * (high + 0.5) / float(1 << 64)

    def value(place: int) -> Column:
        r = -F.ln(product(F.xxhash64("term", F.lit(3 * place))))
        bits = F.xxhash64("term", F.lit(3 * place + 1))
        shift = F.shiftrightunsigned(F.xxhash64("term", F.lit(3 * place + 2)), 11) / float(1 << 53)
        step = F.floor(F.col("log_weight") / r + shift)
        return F.ln(-F.ln(product(bits))) - r * (step - shift + 1)

    return bags.groupBy(*keys).agg(*[F.min(value(k)).alias(f"v{k}") for k in range(PLACES)])


def fingerprint() -> Column:
    """Four hex digits for each place's value; the empty string for a text without words."""
    places = [F.substring(F.hex(F.xxhash64(f"v{k}")), -4, 4) for k in range(PLACES)]
    return F.when(F.col("v0").isNull(), F.lit("")).otherwise(F.concat(*[F.lpad(p, 4, "0") for p in places]))


def likeness(a: Column, b: Column) -> Column:
    """Share of places at which two fingerprints agree; 1 for two texts without words."""
    same = sum((F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4)).cast("int") for k in range(PLACES))
    return F.when((a == "") & (b == ""), F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(same / float(PLACES))


def successors(ids: DataFrame) -> DataFrame:
    """``ids`` with ``next_id``, the next larger ``doc_id``; the largest is followed by
    the smallest.  Rows are ordered within ranges; only each range's first id is
    compared across ranges."""
    rows = stored(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ordered-ids")
    heads = rows.groupBy("range").agg(F.min("doc_id").alias("head"))
    following = heads.select("range", F.coalesce(F.lead("head").over(Window.orderBy("range")), F.min("head").over(Window.partitionBy())).alias("after"))
    own = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return rows.withColumn("next_id", own).join(F.broadcast(following), "range").select(
        *ids.columns, F.coalesce("next_id", "after").alias("next_id"))


def word_tasks(texts: DataFrame) -> int:
    """How many tasks share texts of ``n_chars`` characters, so that each can count
    its words in memory: the session's shuffle partitions, or more for long texts."""
    chars = texts.agg(F.sum("n_chars")).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(chars / TASK_CHARS))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose last quarter is replaced.

    The copy ends with as many characters from the start of the next document's
    text, by ``doc_id``.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  Null texts count as empty, and
    texts without words have an empty fingerprint.  ``doc_id`` must be unique.
    An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = stored(successors(texts.select("doc_id", F.length("text").cast("long").alias("n_chars"))), "next-documents")
    placed = texts.repartition(word_tasks(order), "doc_id")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for"), F.floor(F.col("n_chars") / 4).cast("int").alias("quarter"))
    tails = placed.join(wanted, "doc_id").select(F.col("for").alias("doc_id"), "quarter", F.expr("left(text, quarter)").alias("tail"))
    both = placed.join(tails, "doc_id").withColumn("edited", F.concat(F.expr("left(text, length(text) - quarter)"), "tail"))
    versions = both.select("doc_id", F.explode(F.array(
        F.struct(F.lit(0).alias("version"), F.col("text").alias("body"), F.lit(None).cast("string").alias("sha256")),
        F.struct(F.lit(1).alias("version"), F.col("edited").alias("body"), F.sha2("edited", 256).alias("sha256")),
    )).alias("of"))
    words = versions.select("doc_id", "of.version", "of.sha256", F.explode(F.split("of.body", BLANK)).alias("word"))
    # A blank at either end leaves an empty piece, which counts as no word but keeps the text's row.
    bags = words.groupBy("doc_id", "version", "sha256", F.when(F.col("word") != "", F.xxhash64("word")).alias("term")).count()
    bags = bags.withColumn("log_weight", F.when(F.col("term").isNotNull(), F.log(F.col("count").cast("double"))))
    marks = stored(samples(bags, ["doc_id", "version", "sha256"]).select("doc_id", "version", "sha256", fingerprint().alias("mark")), "fingerprints")
    plain = marks.where("version = 0").select("doc_id", F.col("mark").alias("fingerprint"))
    edited = marks.where("version = 1").select("doc_id", F.col("sha256").alias("edited_sha256"), F.col("mark").alias("edited_fingerprint"))
    following = plain.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    rows = order.join(plain, "doc_id").join(edited, "doc_id").join(following, "next_id")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
