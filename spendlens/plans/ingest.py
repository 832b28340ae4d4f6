"""Load raw billing files into a clean line-item table partitioned by usage day.

Rows whose account id is not exactly 12 ASCII digits or whose currency is not
exactly ``USD`` are quarantined with a reason; all others are kept unchanged,
one row per charge id. A load appends only charges that the table lacks, so
loading the same files again writes nothing. Amount, usage type and record type
may be null and are kept.

Downstream reports can read the clean table with ``deduplicated=True`` and
skip the per-run de-duplication shuffle; day partitions let a 95-day report
read only its own days.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendlens.operators.costs import LINE_ITEM_COLUMNS
from spendlens.schemas import LINE_ITEMS
from spendlens.session import scratch_path
from spendlens.sources.store import append_new, dataset_exists, staged
from spendlens.sources.tables import table_path

# Account ids are exactly twelve ASCII digits; leading zeros are significant.
ACCOUNT_ID_PATTERN = r"\A[0-9]{12}\z"
ACCEPTED_CURRENCY = "USD"
PARTITION = "usage_date"


def reject_reason(account_id: Column | None = None, currency: Column | None = None) -> Column:
    """Why a line item cannot be used, or null when it can."""
    account = account_id if account_id is not None else F.col("account_id")
    cur = currency if currency is not None else F.col("currency")
    bad_account = account.isNull() | ~account.rlike(ACCOUNT_ID_PATTERN)
    bad_currency = cur.isNull() | (cur != F.lit(ACCEPTED_CURRENCY))
    return F.when(bad_account, F.lit("account_id is not 12 digits")).when(
        bad_currency, F.lit("currency is not USD")
    )


def ingest(spark: SparkSession, raw: DataFrame, clean_root: str, quarantine_root: str) -> None:
    """Add one load of raw line items to the clean table and the quarantine.

    The raw files are read once: the rows are staged with their
    ``reject_reason``, null for accepted ones. Copies within the load are dropped
    on the way into the tables, so all columns are shuffled only once.
    """
    with staged(raw.withColumn("reject_reason", reject_reason()), "load") as load:
        accepted = load.where(F.col("reject_reason").isNull()).select(*LINE_ITEM_COLUMNS)
        append_new(spark, accepted, clean_root, PARTITION)
        append_new(spark, load.where(F.col("reject_reason").isNotNull()), quarantine_root, PARTITION)


def ingest_new_files(spark: SparkSession, source: str, root: str) -> None:
    """Load the line-item files of ``source`` that ``root`` has not loaded yet.

    Loaded files are listed in ``root/loaded_files``. Files count by path and are
    expected not to change once delivered. A load that fails before its end is
    repeated as a whole the next time and adds only what is missing.
    """
    log = os.path.join(root, "loaded_files")
    files = set(spark.read.schema(LINE_ITEMS).parquet(source).inputFiles())
    if dataset_exists(spark, log):
        files -= {row[0] for row in spark.read.schema("file string").parquet(log).collect()}
    if not files and dataset_exists(spark, clean_table(root)):
        return
    raw = spark.read.schema(LINE_ITEMS).parquet(*(sorted(files) or [source]))
    ingest(spark, raw, clean_table(root), os.path.join(root, "quarantine"))
    spark.createDataFrame([(file,) for file in sorted(files)], "file string").coalesce(1).write.mode("append").parquet(log)


def clean_table(root: str) -> str:
    """Where a warehouse keeps its clean line items."""
    return os.path.join(root, "line_items")


def read_clean(spark: SparkSession, clean_root: str) -> DataFrame:
    """The clean line-item table with its declared schema (typed even when nothing was accepted)."""
    if not dataset_exists(spark, clean_root):
        return spark.createDataFrame([], LINE_ITEMS)
    return spark.read.schema(LINE_ITEMS).parquet(clean_root).select(*LINE_ITEMS.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Rejected line items with their ``reject_reason`` (typed even when nothing was rejected)."""
    schema = StructType(LINE_ITEMS.fields + [StructField("reject_reason", StringType(), True)])
    if not dataset_exists(spark, quarantine_root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(quarantine_root).select(*schema.fieldNames())


def ingest_line_items(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Ingest the new line-item files of ``data_dir`` into ``warehouse_dir`` and return the clean table."""
    root = warehouse_dir or scratch_path(spark, "ingest")
    ingest_new_files(spark, table_path(data_dir, "line_items"), root)
    return read_clean(spark, clean_table(root))
