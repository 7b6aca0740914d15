"""Training-data jobs over the ``documents`` and ``embeddings`` tables of an input folder."""

from __future__ import annotations

import os

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import alignment, fingerprints, licenses, line_dedup, manifest, mixing, near_dedup, packing, quality_classifier, quality_rules, secrets, vector_dedup
from tickframe.llm import token_counts as tokens


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    return mixing.mix(documents(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = documents(spark, sf_dir).select("doc_id", "lang", "source", "text")
    return quality_rules.verdicts(docs)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates, on shingles of four words."""
    return near_dedup.near_duplicates(documents(spark, sf_dir), width=4)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by character models."""
    return secrets.secret_spans(documents(spark, sf_dir))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that nearly repeat an earlier line of the corpus."""
    return line_dedup.line_report(documents(spark, sf_dir))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are known licences, and licence notices inside the others."""
    return licenses.license_matches(documents(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score from a network fitted on the labelled ones."""
    return quality_classifier.quality_scores(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edited_fingerprints(documents(spark, sf_dir))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return tokens.token_counts(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers cut every document: their common ends and linked tokens."""
    return alignment.corpus_alignment(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof in the dataset's hash tree, and whether a received copy passes it.

    Of the received copies about a third have lost their capital letters A-Z.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    damaged = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return manifest.manifest(documents(spark, sf_dir), received=F.when(damaged, lowered).otherwise(F.col("text")))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's class of near duplicates, at a cosine of 0.9."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
