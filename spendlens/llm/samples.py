"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import small_side


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int) -> pa.Table:
    """``(label, text)`` of about ``rows`` documents of each label, or all if it has fewer.

    ``labels(doc_id, label)`` has few distinct labels; rows without one are
    left out. A document is chosen by a hash of its id, so reruns agree.
    """
    labels = labels.where("label is not null")
    shares = labels.groupBy(F.col("label").alias("counted")).agg((F.lit(float(rows)) / F.count("*")).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    chosen = labels.join(small_side(shares, shares.count()), F.col("label") == F.col("counted")).where(chance < F.col("share"))
    texts = documents.select("doc_id", "text").join(small_side(chosen, rows * shares.count()), "doc_id")
    return texts.orderBy("label", F.xxhash64("doc_id"), F.xxhash64("text")).select("label", "text").toArrow()
