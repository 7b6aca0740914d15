"""Small logs that say which files of a table count.

A writer first writes new files beside the old ones and then adds one entry here.
Readers follow the latest entries, so a writer that stops midway changes nothing.
One writer at a time may work on a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log at ``path``; no rows before its first entry."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add(spark: SparkSession, path: str, schema: str, rows: list[tuple]) -> None:
    """Add ``rows`` in one file, so that they count all together or not at all."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
