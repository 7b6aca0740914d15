"""Intermediate tables of the training-data operators.

Each call writes a table of its own under the folder that the session names in
``spark.checkpoint.dir``, which every executor reaches.  Reading a written table
cuts the lineage, so a lost executor costs only its own tasks.  The tables stay
until the owner of that folder clears it, because returned results read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tickframe.session import shared_root


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as Parquet in a new folder and return its path."""
    path = f"{shared_root(df.sparkSession).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back."""
    path = write_table(df, name)
    return df.sparkSession.read.schema(df.schema).parquet(path)
