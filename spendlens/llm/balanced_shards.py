"""Contiguous shards of nearly equal bytes, cut from a global prefix sum of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, small_side
from spendlens.session import checkpointed

SHARDS = 16


def balanced_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign each row of ``documents(doc_id, text)`` to a shard and a slot in it, in ``doc_id`` order.

    A row's size is its text's UTF-8 bytes plus one; a null text counts as
    empty. The sizes before each row are summed over the whole table from the
    totals of ranges of ids, and the row belongs to the shard in whose equal
    share of all bytes its middle lies. Shard sizes therefore differ by about
    one document at most. Slots count from 0 without gaps. Null ids come first,
    and rows of the same id stand side by side. A document larger than a share
    can leave a shard empty.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    ranged = sizes.repartitionByRange("doc_id", "text_crc32").withColumn("part", F.spark_partition_id())
    ranged = checkpointed(ranged)

    # One row per range, so these windows stay small however large the table is.
    totals = ranged.groupBy("part").agg(F.sum("size").alias("part_size"), F.count("*").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = checkpointed(totals.select(
        "part",
        F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.ceil(F.sum("part_size").over(everything) / shards).alias("share"),
    ))

    within = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("size_before") + F.sum("size").over(within) - F.expr("size div 2") - 1
    numbered = ranged.join(small_side(offsets, offsets.count()), "part").select(
        "doc_id", "size", "text_crc32",
        (F.col("rows_before") + F.count("*").over(within)).alias("number"),
        middle.alias("middle"), "share",
    )
    numbered = checkpointed(
        numbered.withColumn("shard", F.least(F.lit(shards - 1), F.expr("middle div share")).cast("int")).drop("middle", "share")
    )
    firsts = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered.join(small_side(firsts, shards), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in 16 shards of nearly equal bytes.

    ``grown_shard`` is null: with one shard more, every cut moves.
    """
    return balanced_shards(read_table(spark, folder, "documents")).withColumn("grown_shard", F.lit(None).cast("int"))
