"""Readers of the text tables, and joins with small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side of a join may be broadcast up to this many rows of a few numbers each.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_side(frame: DataFrame, rows: int) -> DataFrame:
    """The frame with a broadcast hint if its counted rows are few enough, else as it is."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


def unused_name(frame: DataFrame, name: str) -> str:
    """The name, with underscores added until no column of the frame has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
