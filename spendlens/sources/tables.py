"""Readers for the billing tables, always with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spendlens.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; no inference."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for a stream, which takes a pattern where the table is one file, not a folder of files."""
    return table_path(data_dir, name) + "*"
