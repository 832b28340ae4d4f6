"""Ingest: rejected rows go to quarantine with a reason; loading again adds nothing."""

import datetime as dt

from builders import T, line_item, line_items_frame
from pyspark.sql import functions as F

from spendlens.plans.ingest import clean_table, ingest, ingest_line_items, read_clean, read_quarantine
from spendlens.sources.tables import read_table


def test_quarantine_and_repeat_loads(spark, tmp_path):
    # Made-up rows: two usable charges (one re-delivered), and malformed ids and currencies.
    rows = [
        line_item(1, T, "000000000001", "Compute", 2),
        line_item(1, T, "000000000001", "Compute", 2),
        line_item(2, T - dt.timedelta(days=1), "000000000002", "Storage", None, record_type=None),
        line_item(3, T, "00000000001", "Compute", 1),
        line_item(4, T, "٠٠٠٠٠٠٠٠٠٠٠١", "Compute", 1),
        line_item(5, T, "000000000003", "Compute", 1, currency="usd"),
        line_item(6, T, "000000000003", "Compute", 1, currency=None),
        line_item(7, T, "000000000003 ", "Compute", 1),
        line_item(8, T, "000000000003\n", "Compute", 1),
    ]
    clean_root, quarantine_root = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for _ in range(2):
        ingest(spark, line_items_frame(spark, rows), clean_root, quarantine_root)
    clean = sorted((r["line_item_id"], r["amount"]) for r in read_clean(spark, clean_root).collect())
    assert clean == [(1, 2), (2, None)]
    reasons = {r["line_item_id"]: r["reject_reason"] for r in read_quarantine(spark, quarantine_root).collect()}
    assert reasons == {
        3: "account_id is not 12 digits",
        4: "account_id is not 12 digits",
        5: "currency is not USD",
        6: "currency is not USD",
        7: "account_id is not 12 digits",
        8: "account_id is not 12 digits",
    }


def _files(root):
    return {str(path): path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


def test_second_load_of_the_same_files_writes_nothing(spark, sf0001, tmp_path):
    ingest_line_items(spark, sf0001, str(tmp_path))
    before = _files(tmp_path)
    ingest_line_items(spark, sf0001, str(tmp_path))
    ingest(spark, read_table(spark, sf0001, "line_items"), clean_table(str(tmp_path)), str(tmp_path / "quarantine"))
    assert _files(tmp_path) == before


def test_one_day_load_leaves_other_files_unchanged(spark, tmp_path):
    roots = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    days = [T - dt.timedelta(days=x) for x in range(3)]
    ingest(spark, line_items_frame(spark, [line_item(x, day, "000000000001", "A", 1) for x, day in enumerate(days)]), *roots)
    before = _files(tmp_path)
    ingest(spark, line_items_frame(spark, [line_item(9, days[1], "000000000001", "A", 1)]), *roots)
    after = _files(tmp_path)
    assert before.items() <= after.items() and all(str(days[1]) in path for path in after.keys() - before.keys())


def test_later_load_merges_into_touched_days_only(spark, tmp_path):
    clean_root, quarantine_root = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    ingest(spark, line_items_frame(spark, [line_item(1, T, "000000000001", "A", 1)]), clean_root, quarantine_root)
    later = [line_item(2, T, "000000000001", "A", 2), line_item(3, T + dt.timedelta(days=1), "000000000001", "A", 3)]
    ingest(spark, line_items_frame(spark, later), clean_root, quarantine_root)
    assert sorted(r["line_item_id"] for r in read_clean(spark, clean_root).collect()) == [1, 2, 3]


def test_a_load_reads_its_files_once(spark, sf0001, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def passed(_):
        seen.add(1)
        return True

    raw = read_table(spark, sf0001, "line_items").where("line_item_id % 10 = 0")
    ingest(spark, raw.where(passed("line_item_id")), str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert seen.value == raw.count()
