"""Keep the daily fact table current from billing rows read as a stream.

Each batch appends the charges that the stored charge table does not hold yet,
then the batch's usage days are summed again from all their stored charges and
replace those days of the fact table. Charges are recognised by id in the
stored days themselves, not in the stream's memory, so a charge counts once
however late it arrives or is delivered again. Both steps give the same tables
when a batch is repeated after a failure.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.functions.categories import relabelled_service
from spendlens.functions.money import exact_sum
from spendlens.operators.costs import exclude_record_types
from spendlens.schemas import DAILY_COSTS, LINE_ITEMS
from spendlens.session import scratch_path
from spendlens.sources.store import append_new, dataset_exists, in_partitions, staged
from spendlens.sources.tables import stream_path

KEYS = ["date", "account_id", "service"]


def countable_charges(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The columns of line items that daily costs depend on."""
    return exclude_record_types(items, config).select(
        F.col("usage_date").alias("date"), "line_item_id", "account_id", relabelled_service().alias("service"), "amount"
    )


def add_charges(spark: SparkSession, items: DataFrame, charge_root: str, fact_root: str, config: ReportConfig = DEFAULT_CONFIG) -> None:
    """Add one batch of line items to the stored charges and bring its days of the fact table up to date."""
    with staged(countable_charges(items, config), "stream-batch") as charges:
        days = append_new(spark, charges, charge_root, "date")
        if days:
            stored = in_partitions(spark.read.schema(charges.schema).parquet(charge_root), "date", days)
            costs = stored.groupBy(*KEYS).agg(exact_sum("amount").alias("cost"))
            costs.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "date"
            ).parquet(fact_root)


def start_daily_cost_stream(
    spark: SparkSession,
    source: str,
    warehouse_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    config: ReportConfig = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Start the stream from a folder of line-item Parquet files into ``warehouse_dir``.

    The warehouse holds the fact table ``daily_costs``, the ``charges`` it is
    summed from and the stream's checkpoint. New files are picked up in order
    of arrival.
    """
    reader = spark.readStream.schema(LINE_ITEMS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    charge_root, fact_root = os.path.join(warehouse_dir, "charges"), os.path.join(warehouse_dir, "daily_costs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_charges(batch.sparkSession, batch, charge_root, fact_root, config)

    writer = reader.parquet(source).writeStream.option("checkpointLocation", os.path.join(warehouse_dir, "_checkpoint"))
    writer = writer.foreachBatch(sink)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_fact_table(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The daily costs that a stream keeps in ``warehouse_dir``."""
    fact_root = os.path.join(warehouse_dir, "daily_costs")
    if not dataset_exists(spark, fact_root):
        return spark.createDataFrame([], DAILY_COSTS)
    return spark.read.schema(DAILY_COSTS).parquet(fact_root).select(*DAILY_COSTS.fieldNames())


def stream_daily_costs(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Stream the line items of ``data_dir`` into a fact table and return it when caught up."""
    root = warehouse_dir or scratch_path(spark, "stream-daily-costs")
    start_daily_cost_stream(spark, stream_path(data_dir, "line_items"), root).awaitTermination()
    return read_fact_table(spark, root)
