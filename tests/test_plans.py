"""Plan shape: JVM-side expressions, filters at the scan, one scan of the fact table."""

import datetime as dt

import pytest

from spendlens.plans import jobs
from spendlens.sources.store import HistoryStore, in_partitions
from spendlens.sources.tables import read_table

DAY = "2026-04-01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["service_summary", "insight_feed", "account_digest", "account_documents", "cost_deltas", "daily_costs"]
)
def test_no_python_udf(spark, sf0001, name):
    job = getattr(jobs, name)
    df = job(spark, sf0001, DAY) if name != "daily_costs" else job(spark, sf0001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_filters_reach_the_scan_and_read_few_columns(spark, sf0001):
    df = jobs.service_summary(spark, sf0001, DAY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("line_items.parquet") == 1
    formatted = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(formatted)
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters") and "usage_date" in line]
    assert scan and "record_type" in scan[0]
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "usage_date" in line][0]
    assert "description" not in schema and "loaded_at" not in schema and "currency" not in schema


def test_charge_dedupe_is_a_hash_aggregate(spark, sf0001):
    plan = _plan(jobs.daily_costs(spark, sf0001))
    assert "SortAggregate" not in plan


def test_merges_read_only_the_days_they_touch(spark, sf0001, tmp_path):
    day = dt.date(2026, 3, 3)
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.seed(read_table(spark, sf0001, "cost_history"))
    read_table(spark, sf0001, "line_items").write.partitionBy("usage_date").parquet(str(tmp_path / "items"))
    items = in_partitions(spark.read.parquet(str(tmp_path / "items")), "usage_date", [day])
    for df in (store.read_days([day]), items):
        filters = _plan(df).split("PartitionFilters: [")[1].split("]")[0]
        assert "2026-03-03" in filters or str((day - dt.date(1970, 1, 1)).days) in filters


def test_documents_compute_daily_costs_once_and_ranks_sort_no_whole_day(spark, sf0001):
    assert "line_items" not in _plan(jobs.account_documents(spark, sf0001, DAY))  # they read the checkpoint
    windows = [line for line in _plan(jobs.rank_accounts(spark, sf0001, DAY)).splitlines() if "Window [row_number()" in line]
    assert windows and all("_range" in line for line in windows)
