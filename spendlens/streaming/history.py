"""Keep the history store current as daily history files arrive.

Each micro-batch of slice rows becomes store items; for every key the item
with the latest write time wins (ties: a slice row beats the stored item,
then the larger run id). Only the day partitions a batch touches are read,
merged and rewritten. Items keep the run that delivered them, which settles
ties between batches. The merge keeps the maximum, so replaying a batch after
a restart gives the same store, and a late backfill of an old day is merged
like any other slice (no watermark drops it).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.operators.history import HISTORY_KEY, SECONDS_PER_DAY, history_key, stored_cost
from spendlens.schemas import HISTORY_SLICES
from spendlens.session import scratch_path
from spendlens.sources.store import STORED_HISTORY, HistoryStore, days_of, staged
from spendlens.sources.tables import read_table, stream_path


def slice_items(slices: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """History slice rows as store items, with their run id."""
    return slices.select(
        "account_id",
        history_key(F.col("report_date"), F.col("service")).alias("history_key"),
        F.col("report_date").alias("date"),
        "service",
        stored_cost(F.col("cost")).alias("cost"),
        "ingested_at",
        (F.unix_seconds("ingested_at") + F.lit(config.history_retention_days * SECONDS_PER_DAY)).alias("expires_at"),
        "run_id",
    )


def latest_items(items: DataFrame) -> DataFrame:
    """One item per key: latest ``ingested_at``, then slice rows before exported items, then larger ``run_id``."""
    winner = F.max(F.struct("ingested_at", F.coalesce("run_id", F.lit(-1)).alias("order"), "run_id", "date", "service", "cost", "expires_at"))
    return items.groupBy("account_id", "history_key").agg(winner.alias("w")).select(
        "account_id", "history_key", *[f"w.{name}" for name in STORED_HISTORY.fieldNames() if name not in HISTORY_KEY]
    )


def merge_slices(store: HistoryStore, batch: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> None:
    """Merge one batch of slice rows into the store, reading and writing only the batch's days."""
    with staged(slice_items(batch, config), "history-batch") as incoming:
        days = days_of(incoming, "date")
        if days:
            stored = store.read_days(days)
            store.replace_days(latest_items(stored.unionByName(incoming)), days)


def start_history_stream(
    spark: SparkSession,
    source: str,
    store: HistoryStore,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    config: ReportConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start merging history slice files from ``source`` into ``store``."""
    reader = spark.readStream.schema(HISTORY_SLICES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_slices(store, batch, config)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_history(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Seed a store from ``data_dir``'s history export, stream its slices in, return the store."""
    root = warehouse_dir or scratch_path(spark, "history-stream")
    store = HistoryStore(spark, os.path.join(root, "history"))
    if not store.exists():
        store.seed(read_table(spark, data_dir, "cost_history"))
    query = start_history_stream(spark, stream_path(data_dir, "history_slices"), store, os.path.join(root, "_checkpoint"))
    query.awaitTermination()
    return store.read()
