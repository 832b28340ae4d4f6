"""Durable datasets the daily run writes: report tables, the history store and the run log.

All datasets are Parquet folders partitioned by a date column. A day is
replaced by overwriting exactly its partition folder, so other days stay
untouched and a re-run of the same day gives the same stored rows. A day with
no rows is still written (as a typed, empty file), which both replaces an
earlier run of that day and keeps the dataset readable.

Merges that read and rewrite the same partition (history upserts) are first
staged in a new folder under the shared checkpoint folder, because Spark cannot
overwrite a path it is reading. They name the touched days as literals, so only
those partitions are read.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendlens.schemas import HISTORY, RUN_LOG
from spendlens.session import checkpointed, scratch_path

HISTORY_PARTITION = "date"
FILE_ROWS = 500_000
# Rows one task sorts while it gathers days; they fit its memory, so they need not go to disk.
TASK_ROWS = 1_200_000
# Files keep the run that delivered an item, to settle ties with later slices of the same write time.
STORED_HISTORY = StructType([*HISTORY.fields, StructField("run_id", LongType())])


def partition_path(root: str, column: str, value: dt.date) -> str:
    """Folder of one date partition, ``root/column=YYYY-MM-DD``."""
    return os.path.join(root, f"{column}={value.isoformat()}")


def _file_system(spark: SparkSession, root: str):
    """The Hadoop path of a folder and the file system it lies on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def dataset_exists(spark: SparkSession, root: str) -> bool:
    """Whether a dataset folder exists (on any Hadoop file system)."""
    path, fs = _file_system(spark, root)
    return fs.exists(path)


def days_of(df: DataFrame, column: str) -> list[dt.date]:
    """The distinct days of a date column, in order: one value per calendar day, however many rows."""
    return sorted(row[0] for row in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def in_partitions(df: DataFrame, column: str, days: list[dt.date]) -> DataFrame:
    """Rows of the given date partitions. The days are literals, so other partitions are never listed for reading."""
    return df.where(F.col(column).isin(days) if days else F.lit(False))


def write_day(df: DataFrame, root: str, column: str, value: dt.date) -> None:
    """Replace partition ``column=value`` of the dataset at ``root`` with ``df`` (rows of that day).

    The rows come out of an adaptively coalesced shuffle (report outputs end in
    an aggregate or window), so the write keeps that stage's parallelism and a
    small day still becomes few files.
    """
    rows = df.where(F.col(column) == F.lit(value)).drop(column)
    rows.write.mode("overwrite").parquet(partition_path(root, column, value))


def write_days(df: DataFrame, root: str, column: str, days: list[dt.date]) -> None:
    """Replace partitions ``column=d`` for every report day ``d`` in ``days`` with the rows of ``df``.

    One dynamic partition overwrite writes every day that has rows, rebalanced
    by day so a large day is split over several tasks. A day without rows
    leaves its folder untouched, so a folder whose file names did not change
    (listed before and after, metadata only) is replaced by a typed, empty
    partition; an earlier run's rows for it do not survive. ``df`` is
    computed once.
    """
    before = {day: partition_files(df.sparkSession, root, column, day) for day in days}
    df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(root)
    for day in days:
        files = partition_files(df.sparkSession, root, column, day)
        if files is None or files == before[day]:
            write_day(df.sparkSession.createDataFrame([], df.schema), root, column, day)


def partition_files(spark: SparkSession, root: str, column: str, value: dt.date) -> frozenset[str] | None:
    """Names of the files in one date partition folder, or None when it does not exist."""
    path, fs = _file_system(spark, partition_path(root, column, value))
    if not fs.exists(path):
        return None
    return frozenset(status.getPath().getName() for status in fs.listStatus(path))


def read_dataset(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a date-partitioned dataset with its declared schema (partition column typed)."""
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*schema.fieldNames())


@contextmanager
def staged(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``df`` written to a new folder under the shared checkpoint folder and read back, for the length of a block.

    This cuts the lineage: a lost executor re-reads the stored files instead of
    recomputing from raw input, and a dataset can be overwritten with rows
    derived from it. The folder is deleted when the block ends.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, purpose)
    try:
        df.write.mode("errorifexists").parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path, fs = _file_system(spark, folder)
        fs.delete(path, True)


def gathered_once(rows: DataFrame, sizes: dict[dt.date, int], partition: str, key: str) -> DataFrame:
    """``rows`` without copies, gathered by day for their files; ``sizes`` counts the rows of each day.

    A day is split by key into parts of about FILE_ROWS rows, and the parts are
    dealt evenly to tasks of about TASK_ROWS rows, however many shuffle partitions
    the session sets. One sort in each task brings copies together and orders the
    days for the write.
    """
    spark = rows.sparkSession
    parts, first = [], 0
    for day, size in sorted(sizes.items()):
        parts.append((day, first, 1 + size // FILE_ROWS))
        first += parts[-1][2]
    tasks = min(first, max(spark.sparkContext.defaultParallelism, 1 + sum(sizes.values()) // TASK_ROWS))
    dealt = F.broadcast(spark.createDataFrame(parts, f"`{partition}` date, _first long, _parts long"))
    hashed = F.xxhash64(key)
    part = F.coalesce(F.col("_first") + F.pmod(hashed, F.col("_parts")), hashed)  # rows without a day are dealt by key
    placed = rows.join(dealt, partition, "left").select(*rows.columns, F.pmod(part, F.lit(tasks)).cast("int").alias("_task"))
    others = [column for column in rows.columns if column not in (partition, key)]
    copies = Window.partitionBy(partition, key, *others, "_task").orderBy(key)
    once = placed.repartitionById(tasks, F.col("_task")).withColumn("_copy", F.row_number().over(copies))
    return once.where(F.col("_copy") == 1).select(*rows.columns)


def append_new(spark: SparkSession, rows: DataFrame, root: str, partition: str, key: str = "line_item_id") -> list[dt.date]:
    """Add the rows whose key the day-partitioned dataset does not hold yet, copies once; return the days of all ``rows``.

    ``rows`` are stored ones, so they can be read twice. The shuffle that brings
    copies together also gathers each day for its files. Only the files of their
    days are read, and only their keys. Files already stored stay as they are, and
    a load that brings nothing new writes none. A repeated load after a failure
    adds what is missing.
    """
    sizes = dict(rows.where(F.col(partition).isNotNull()).groupBy(partition).count().collect())
    days = sorted(sizes)
    if not days:
        return days
    if dataset_exists(spark, root):
        known = in_partitions(spark.read.schema(rows.schema).parquet(root), partition, days).select(partition, key)
        rows = checkpointed(rows.join(known, [partition, key], "left_anti").select(*rows.columns))
        if rows.isEmpty():
            return days
    gathered_once(rows, sizes, partition, key).write.mode("append").partitionBy(partition).parquet(root)
    return days


class HistoryStore:
    """The history store as a Parquet dataset partitioned by cost day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        return dataset_exists(self.spark, self.root)

    def read(self) -> DataFrame:
        return self.read_days(None).select(*HISTORY.fieldNames())

    def read_days(self, days: list[dt.date] | None) -> DataFrame:
        """Items of the given cost days (all days for None) with ``run_id``, null unless a slice stream wrote them."""
        stored = read_dataset(self.spark, self.root, STORED_HISTORY)
        return stored if days is None else in_partitions(stored, HISTORY_PARTITION, days)

    def seed(self, items: DataFrame) -> None:
        """Create the store from an export of items (one write, partitioned by day)."""
        items.select(*HISTORY.fieldNames()).hint("rebalance", HISTORY_PARTITION).write.mode("errorifexists").partitionBy(
            HISTORY_PARTITION
        ).parquet(self.root)

    def replace_days(self, merged: DataFrame, days: list[dt.date]) -> None:
        """Write the merged items of the touched days back in place of those day partitions.

        The merge is staged first (Spark cannot overwrite what it reads), then
        written with one dynamic partition overwrite, which replaces exactly
        the days present in the data. A touched day left with no items is
        replaced by a typed, empty partition.
        """
        with staged(merged, "history-merge") as items:
            filled = set(days_of(items, HISTORY_PARTITION))
            items.hint("rebalance", HISTORY_PARTITION).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(HISTORY_PARTITION).parquet(self.root)
            for day in sorted(set(days) - filled):
                write_day(items, self.root, HISTORY_PARTITION, day)


class RunLog:
    """Append-only log of daily runs (one row per start)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self) -> DataFrame:
        if not dataset_exists(self.spark, self.root):
            return self.spark.createDataFrame([], RUN_LOG)
        return self.spark.read.schema(RUN_LOG).parquet(self.root)

    def append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, RUN_LOG).coalesce(1).write.mode("append").parquet(self.root)
