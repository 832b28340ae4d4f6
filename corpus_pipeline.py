"""From raw documents to training tokens.

``STAGES`` are applied in order. Each is called with the session, the documents
that the stage before it kept, and the data folder, and returns the documents
it keeps with all their columns; the last returns the token files' index. Every
result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.benchmark_overlap import is_contaminated, with_benchmark_overlap
from spendlens.llm.near_duplicates import near_duplicates
from spendlens.llm.quality import THRESHOLD, fit_quality, with_quality
from spendlens.llm.source_mix import mix_sources
from spendlens.llm.tables import read_table, small_side, unused_name
from spendlens.llm.token_files import token_index, write_tokens
from spendlens.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the ``labels`` table."""
    model, score = fit_quality(docs, read_table(spark, sf_dir, "labels")), unused_name(docs, "score")
    return with_quality(docs, model, score).where(F.col(score) >= THRESHOLD).drop(score)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows of one id stay or go together."""
    name = unused_name(docs, "doubled")
    doubled = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias(name))
    return docs.join(small_side(doubled, docs.count()), docs["doc_id"] == F.col(name), "left_anti")


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with passages of the ``benchmark`` table."""
    overlap = unused_name(docs, "overlap")
    found = with_benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), overlap)
    return found.where(~is_contaminated(overlap)).drop(overlap)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of words.

    Copies of a document keep its id. Rows of one id, or without any, count as one document.
    """
    mixed, copies = unused_name(docs, "mixed"), unused_name(docs, "copies")
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias(mixed)).agg(F.max("copies").alias(copies))
    found = docs.join(small_side(taken, docs.count()), docs["doc_id"].eqNullSafe(F.col(mixed)))
    # The columns are named before the copies are made, which adds one more.
    repeated = found.select(*[docs[f"`{x}`"] for x in docs.columns], F.explode(F.sequence(F.lit(1), copies)).alias(mixed))
    return repeated.drop(mixed)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids as compressed files and return where each document lies in them."""
    folder = scratch_path(spark, "tokens")
    write_tokens(docs, folder)
    return token_index(spark, folder).withColumn("folder", F.lit(folder))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result lies in a new folder of the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
