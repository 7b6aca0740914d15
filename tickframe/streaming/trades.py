"""Structured Streaming over trade prints.

Both jobs read Parquet files as they land in a folder, drop resent prints
across micro-batches (``dropDuplicatesWithinWatermark`` on ``trade_id``), keep
their aggregates in the state store under an event-time watermark wide enough
for prints that arrive days late, and emit changed keys in update mode to a
keyed sink (:mod:`tickframe.streaming.sinks`) through ``foreachBatch``.  The
checkpoint holds offsets and state, so a restarted query resumes where it
stopped without loss or double counting.

Every micro-batch opens, writes and commits each part of the state, whatever
the part holds.  State is therefore split into one part per core and not into
``spark.sql.shuffle.partitions``; a checkpoint keeps the number it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import nan_to_null
from tickframe.streaming import sinks

TICK_SCHEMA = T.StructType(
    [
        T.StructField("trade_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def state_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that splits state into at most one part per core."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    own.conf.set("spark.sql.shuffle.partitions", str(parts))
    return own


def _prints(spark: SparkSession, landing_dir: str, watermark: str, files_per_trigger: int) -> DataFrame:
    stream = (
        state_session(spark).readStream.schema(TICK_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    return (
        stream.withColumn("price", nan_to_null("price"))
        .filter(F.col("price") > 0)
        .withWatermark("ts", watermark)
        .dropDuplicatesWithinWatermark(["trade_id"])
    )


def _run(query_builder, checkpoint_dir: str):
    query = query_builder.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def minute_bars_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    width: str = "1 minute",
    watermark: str = "3 days",
    files_per_trigger: int = 1,
):
    """Start (or resume) the one-minute bar stream and run it over every file
    landed so far.  Returns the finished streaming query."""
    order = F.struct("ts", "trade_id")
    bars = (
        _prints(spark, landing_dir, watermark, files_per_trigger)
        .groupBy(F.window("ts", width).alias("_w"), "symbol")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("symbol", F.col("_w.start").alias("bar_ts"), "open", "high", "low", "close", "volume", "trades")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, sink_dir, batch_id)

    return _run(bars.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir)


def read_minute_bars(spark: SparkSession, sink_dir: str) -> DataFrame:
    return sinks.read_latest(spark, sink_dir, ["symbol", "bar_ts"], [F.col("trades")])


def last_trade_stream(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    watermark: str = "3 days",
    files_per_trigger: int = 1,
):
    """Start (or resume) the latest-trade stream: per symbol and UTC day the
    latest print and the day's volume; the sink resolves each symbol to its
    latest day."""
    day = (
        _prints(spark, landing_dir, watermark, files_per_trigger)
        .groupBy(F.window("ts", "1 day").alias("_d"), "symbol")
        .agg(
            F.max_by(F.struct("price", "ts", "trade_id"), F.struct("ts", "trade_id")).alias("_last"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("day_volume"),
        )
        .select(
            "symbol",
            F.col("_last.ts").alias("last_ts"),
            F.col("_last.trade_id").alias("last_trade_id"),
            F.col("_last.price").alias("last_price"),
            "day_volume",
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, sink_dir, batch_id)

    return _run(day.writeStream.outputMode("update").foreachBatch(upsert), checkpoint_dir)


def read_last_trade(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per symbol the newest day's row: greatest last print, then newest batch.
    An aggregate, so a symbol updated by every batch is combined in each task
    before its shuffle."""
    log = spark.read.parquet(sink_dir)
    rank = F.struct("last_ts", "last_trade_id", sinks.BATCH_COL)
    return (
        log.groupBy("symbol")
        .agg(F.max_by(F.struct("last_ts", "last_price", "day_volume"), rank).alias("_v"))
        .select("symbol", "_v.last_ts", "_v.last_price", "_v.day_volume")
    )
