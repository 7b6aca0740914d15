"""From raw documents to packed training sequences, one stage after another.

Every stage but the last returns documents with their own columns; it works on
all that the stage before it kept.  ``run`` writes each stage's result, so that a
lost executor or a failed stage costs no earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import line_dedup, mixing, near_dedup, packing, quality_rules
from tickframe.llm.storage import stored


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judged(docs).where("kept").select(docs.columns)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones.

    ``n_chars`` follows the text.  Documents of which nothing is left are dropped.
    """
    count = "n_removed" + "_" * max(map(len, docs.columns))  # longer than every name in use
    rows = line_dedup.without_repeated_lines(docs, count=count)
    rows = rows.where((F.col(count) == 0) | F.col("text").rlike(mixing.WORD))
    return rows.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest id.

    Each row is decided on by a key of its own, so ids may repeat or be null.
    """
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    found = near_dedup.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = found.join(rows.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: none, one or two rows each.

    Id and text together name a document, so ids may repeat or be null.
    """
    named = docs.withColumn("row_key", F.xxhash64("doc_id", "source", "text"))
    copies = mixing.mix(named, key="row_key").select(F.col("doc_id").alias("row_key"), "copies").where("copies > 0").dropDuplicates(["row_key"])
    rows = named.join(copies, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.select(docs.columns)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_stage),
    ("line dedup", line_stage),
    ("near-duplicate removal", near_duplicate_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
