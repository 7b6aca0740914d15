"""Keyed tables maintained batch by batch without a transactional table format.

Each batch writes its rows under ``batch=<id>`` with dynamic partition
overwrite, so rerunning a batch replaces exactly what it wrote before and never
duplicates it.  Readers resolve every key to its newest version with one
aggregate over the key (merge on read), combined in each task before its
shuffle, so a key updated by many batches never gathers in one task; :func:`compact` folds the log into a
single snapshot partition when it grows long.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Replace the rows of batch ``batch_id`` in the keyed table at ``path``."""
    (
        rows.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def read_latest(
    spark: SparkSession, path: str, keys: Sequence[str], rank: Sequence[Column] | None = None
) -> DataFrame:
    """Every key's newest version: the highest batch id, then the greatest
    ``rank`` values."""
    log = spark.read.parquet(path)
    rest = [c for c in log.columns if c not in keys and c != BATCH_COL]
    order = F.struct(F.col(BATCH_COL).alias("_batch"), *[r.alias(f"_r{i}") for i, r in enumerate(rank or [])])
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def compact(spark: SparkSession, path: str, snapshot_path: str, keys: Sequence[str], rank=None) -> None:
    """Write the resolved table as one batch (id 0) of a fresh keyed table."""
    write_batch(read_latest(spark, path, keys, rank), snapshot_path, 0)
