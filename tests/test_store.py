"""Day-partitioned writes: re-runs replace exactly their days, and a day left without rows reads empty."""

import datetime as dt

from pyspark.sql import functions as F

from spendlens.sources import store
from spendlens.sources.store import append_new, read_dataset, write_days

D1, D2, D3 = dt.date(2026, 3, 30), dt.date(2026, 3, 31), dt.date(2026, 4, 1)
SCHEMA = "report_date date, account_id string, cost int"


def _stored(spark, root):
    return sorted(tuple(r) for r in read_dataset(spark, root, spark.createDataFrame([], SCHEMA).schema).collect())


def test_range_rewrite_empties_days_without_rows(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([(D1, "a", 1), (D2, "a", 2), (D2, "b", 3), (D3, "c", 4)], SCHEMA)
    write_days(first, root, "report_date", [D1, D2, D3])
    assert _stored(spark, root) == sorted([(D1, "a", 1), (D2, "a", 2), (D2, "b", 3), (D3, "c", 4)])
    # Re-run of D1..D2 only: D1 changes, D2 has no rows any more, D3 is outside the range and stays.
    second = spark.createDataFrame([(D1, "a", 5)], SCHEMA)
    write_days(second, root, "report_date", [D1, D2])
    assert _stored(spark, root) == sorted([(D1, "a", 5), (D3, "c", 4)])


def test_range_write_of_no_rows_leaves_typed_empty_days(spark, tmp_path):
    root = str(tmp_path / "table")
    write_days(spark.createDataFrame([], SCHEMA), root, "report_date", [D1, D2])
    assert _stored(spark, root) == []
    assert (tmp_path / "table" / "report_date=2026-03-30").is_dir()


def test_append_drops_copies_and_splits_large_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FILE_ROWS", 10)
    root, schema = str(tmp_path / "table"), "day date, line_item_id long, service string"
    rows = [(D1, x, "A") for x in range(40)] * 2 + [(D2, 100, None)] * 2
    assert append_new(spark, spark.createDataFrame(rows, schema), root, "day") == [D1, D2]
    assert append_new(spark, spark.createDataFrame([*rows, (D2, 101, "B"), (D2, 101, "B")], schema), root, "day") == [D1, D2]
    stored = [tuple(row) for row in spark.read.parquet(root).select("day", "line_item_id", "service").collect()]
    assert sorted(stored, key=str) == sorted({*rows, (D2, 101, "B")}, key=str)


def test_append_deals_a_load_to_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FILE_ROWS", 10)
    monkeypatch.setattr(store, "TASK_ROWS", 10, raising=False)
    root, partitions = str(tmp_path / "table"), spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(day, x, "A") for day in (D1, D2, D3, None) for x in range(100)]
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        append_new(spark, spark.createDataFrame(rows * 2, "day date, line_item_id long, service string"), root, "day")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    stored = spark.read.parquet(root)
    assert sorted(map(tuple, stored.select("day", "line_item_id", "service").collect()), key=str) == sorted(rows, key=str)
    per_task = stored.groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count().collect()
    assert max(row["count"] for row in per_task) <= 40
