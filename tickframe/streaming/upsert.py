"""Incremental maintenance of the current-bars table, merged on write.

Symbols are dealt to fixed buckets.  A batch of newly landed fetches is merged with
the buckets that it touches, and only those are rewritten: each into the one of its
two slots that is not in use.  One entry in a log then switches all of them together.
So the stored table has one row per (symbol, ts) after every batch, whatever the
batches are, and a rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.bars import dedupe_bars
from tickframe.sources import switches

STORED_COLS = ("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "fetched_at")
LOG = "load bigint, buckets int, bucket int, slot string"


def _state(spark: SparkSession, target_dir: str) -> tuple[int, int | None, dict[int, str]]:
    """The number of the last load, the table's buckets and the slot in use of each bucket."""
    latest = F.max_by(F.struct("load", "buckets", "slot"), "load").alias("of")
    rows = switches.entries(spark, f"{target_dir}/log", LOG).groupBy("bucket").agg(latest).select("bucket", "of.*").collect()
    return max((r["load"] for r in rows), default=0), rows[0]["buckets"] if rows else None, {r["bucket"]: r["slot"] for r in rows}


def _stored(spark: SparkSession, target_dir: str, slots: dict[int, str]) -> DataFrame:
    """The rows of the given buckets' slots; the scan skips all other folders."""
    chosen = F.lit(False)
    for slot in ("a", "b"):
        chosen = chosen | ((F.col("slot") == slot) & F.col("bucket").isin([b for b, s in slots.items() if s == slot]))
    return spark.read.parquet(f"{target_dir}/rows").where(chosen).select(*STORED_COLS)


def upsert_bars(batch: DataFrame, target_dir: str, buckets: int = 64) -> None:
    """Merge one batch of bar fetches into the table at ``target_dir``.

    ``buckets`` counts when the table is first written; choose it so that a bucket
    stays within some gigabytes.
    """
    spark = batch.sparkSession
    load, known, slots = _state(spark, target_dir)
    buckets = known or buckets
    number = F.pmod(F.xxhash64("symbol"), F.lit(buckets)).cast("int")
    rows = batch.select(*STORED_COLS)
    touched = [r[0] for r in rows.select(number.alias("bucket")).distinct().collect()]
    if not touched:
        return
    current = {b: slots[b] for b in touched if b in slots}
    if current:
        rows = rows.unionByName(_stored(spark, target_dir, current))
    free = {b: "b" if slots.get(b) == "a" else "a" for b in touched}
    merged = dedupe_bars(rows).withColumn("bucket", number)
    merged = merged.withColumn("slot", F.when(F.col("bucket").isin([b for b, s in free.items() if s == "a"]), "a").otherwise("b"))
    (
        merged.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "slot")
        .parquet(f"{target_dir}/rows")
    )
    switches.add(spark, f"{target_dir}/log", LOG, [(load + 1, buckets, b, s) for b, s in free.items()])


def read_bars(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged table: one row per (symbol, ts) holding its latest fetch."""
    return _stored(spark, target_dir, _state(spark, target_dir)[2])
