"""Daily runs with writes: idempotent re-runs, untouched other days, backfills and restarts."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from builders import line_item, line_items_frame
from pyspark.sql import functions as F

from spendlens.config import ReportConfig
from spendlens.operators.audit import stale_report_costs
from spendlens.operators.costs import daily_costs
from spendlens.operators.insights import insight_feed
from spendlens.operators.windows import backfill_summaries
from spendlens.plans import daily_run
from spendlens.plans.jobs import active_accounts as jobs_active_accounts
from spendlens.plans.jobs import backfill_summaries as backfill_summaries_job
from spendlens.plans.jobs import (
    daily_costs_from_pages,
    org_headline,
    report_run,
    resume_missing_report_days,
    tune_insight_thresholds,
)
from spendlens.plans.report import ReportRun
from spendlens.schemas import RUN_LOG
from spendlens.session import ensure_checkpoint_dir
from spendlens.sources.tables import read_table

DAY = "2026-04-01"
NOW = "2026-04-03T03:30:00+00:00"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_of_a_day_is_idempotent(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "wh")
    first = _rows(daily_run.daily_cost_report(spark, sf0001, DAY, NOW, warehouse_dir=warehouse))
    wh = daily_run.Warehouse(spark, warehouse)
    history_once = _rows(wh.history.read())
    feed_once = _rows(wh.read_report("insight_feed", report_run(spark, sf0001, DAY).insight_feed.schema))
    second = _rows(daily_run.daily_cost_report(spark, sf0001, DAY, NOW, warehouse_dir=warehouse))
    assert first == second
    assert _rows(wh.history.read()) == history_once
    assert _rows(wh.read_report("insight_feed", report_run(spark, sf0001, DAY).insight_feed.schema)) == feed_once
    log = wh.run_log.read().collect()
    assert len(log) == 2 and {r["status"] for r in log} == {"success"}
    total = [r for r in first if r[1]][0]
    accounts = [r for r in first if not r[1]]
    assert total[10] == sum(r[10] for r in accounts)
    assert sorted(r[4] for r in accounts) == list(range(1, len(accounts) + 1))


def test_report_tables_replace_only_their_day(spark, sf0001, tmp_path):
    out = str(tmp_path / "reports")
    first = {r["table"]: r["row_count"] for r in daily_run.write_report_tables_job(spark, sf0001, DAY, out).collect()}
    empty_day = "2024-01-01"
    quiet = {r["table"]: r["row_count"] for r in daily_run.write_report_tables_job(spark, sf0001, empty_day, out).collect()}
    assert quiet["insight_feed"] == 0 and quiet["account_rollup"] >= 1
    again = {r["table"]: r["row_count"] for r in daily_run.write_report_tables_job(spark, sf0001, DAY, out).collect()}
    assert again == first
    run = report_run(spark, sf0001, DAY)
    wh = daily_run.Warehouse(spark, out)
    for table, df in run.report_tables().items():
        stored = wh.read_report(table, df.schema)
        assert stored.where(F.col("report_date") == F.lit(dt.date(2026, 4, 1))).count() == first[table] == df.count()
        assert stored.where(F.col("report_date") == F.lit(dt.date(2024, 1, 1))).count() == quiet[table]


def test_backfill_summaries_equal_one_day_runs(spark, sf001):
    base = report_run(spark, sf001, "2026-04-01")
    first, last = dt.date(2026, 3, 29), dt.date(2026, 4, 1)
    many = backfill_summaries(base.costs, base.active, first, last)
    singles = None
    day = first
    while day <= last:
        kept = ReportRun(base.costs, base.active, day).kept
        singles = kept if singles is None else singles.unionByName(kept)
        day += dt.timedelta(days=1)
    assert _rows(many) == _rows(singles)


def test_backfill_summaries_read_the_costs_once(spark, sf0001):
    plan = backfill_summaries_job(spark, sf0001, "2026-03-25", DAY)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [line_item_id#" in line for line in plan.splitlines()) == 1


def test_backfill_restarts_at_the_first_unfinished_day(spark, sf0001, tmp_path):
    warehouse = str(tmp_path / "wh")
    part = daily_run.backfill_reports(spark, sf0001, "2026-03-30", "2026-03-31", NOW, warehouse_dir=warehouse)
    assert part.select("report_date").distinct().count() <= 2
    full = daily_run.backfill_reports(spark, sf0001, "2026-03-30", "2026-04-01", NOW, warehouse_dir=warehouse)
    wh = daily_run.Warehouse(spark, warehouse)
    log = sorted((r["report_date"], r["status"]) for r in wh.run_log.read().collect())
    assert log == [(dt.date(2026, 3, 30), "success"), (dt.date(2026, 3, 31), "success"), (dt.date(2026, 4, 1), "success")]
    stored = wh.read_report("insight_feed", full.schema)
    assert _rows(full) == _rows(stored)
    one_day = report_run(spark, sf0001, DAY).insight_feed
    assert _rows(full.where(F.col("report_date") == F.lit(dt.date(2026, 4, 1)))) == _rows(one_day)


def test_page_run_reports_the_amounts_of_its_pages(spark, sf001, tmp_path):
    pages = daily_run.daily_cost_report_from_pages(spark, sf001, DAY, NOW, warehouse_dir=str(tmp_path / "p"))
    costs = daily_costs_from_pages(spark, sf001).select("date", "account_id", "service", "cost")
    expected = ReportRun(costs, report_run(spark, sf001, DAY).active, dt.date(2026, 4, 1)).account_rollup
    measures = ["account_id", "day_cost", "prev_cost", "avg_30d", "avg_90d"]
    key = lambda row: row[0] or ""
    assert sorted(map(tuple, pages.select(*measures).collect()), key=key) == sorted(map(tuple, expected.select(*measures).collect()), key=key)


def test_account_of_two_organizations_has_one_history_row(spark, sf0001, tmp_path):
    # Each saved page is made to appear under a second organization too, so every cost is billed twice.
    for table in ("account_pages", "cost_history"):
        read_table(spark, sf0001, table).write.parquet(str(tmp_path / f"{table}.parquet"))
    for table in ("cost_pages", "usage_pages"):
        pages = read_table(spark, sf0001, table)
        other = pages.withColumn("payer_account_id", F.concat(F.lit("x"), "payer_account_id")).withColumn("fetch_id", F.col("fetch_id") + 1_000_000)
        pages.unionByName(other).write.parquet(str(tmp_path / f"{table}.parquet"))
    one = daily_run.daily_cost_report_from_pages(spark, sf0001, DAY, NOW, warehouse_dir=str(tmp_path / "one"))
    two = daily_run.daily_cost_report_from_pages(spark, str(tmp_path), DAY, NOW, warehouse_dir=str(tmp_path / "two"))
    assert {row.account_id: row.day_cost for row in two.collect()} == {row.account_id: 2 * row.day_cost for row in one.collect()}
    keys = daily_run.Warehouse(spark, str(tmp_path / "two")).history.read().groupBy("account_id", "history_key").count()
    assert keys.where("count > 1").count() == 0


def test_stored_headline_equals_the_job(spark, sf0001, tmp_path):
    expected = org_headline(spark, sf0001, DAY)
    for _ in range(2):
        daily_run.daily_cost_report(spark, sf0001, DAY, NOW, warehouse_dir=str(tmp_path))
        assert _rows(daily_run.Warehouse(spark, str(tmp_path)).read_report("org_headline", expected.schema)) == _rows(expected)


def test_backfill_of_listed_days_is_the_same_for_any_chunk(spark, sf0001, tmp_path):
    listed = resume_missing_report_days(spark, sf0001, "2026-02-14", "2026-02-17")
    assert listed.count() == 3
    stores = []
    for chunk in (1, 3):
        root = str(tmp_path / str(chunk))
        daily_run.backfill_reports(spark, sf0001, "2026-02-14", "2026-02-17", warehouse_dir=root, chunk_days=chunk, days=listed)
        warehouse = daily_run.Warehouse(spark, root)
        stores.append(sorted(map(str, warehouse.history.read().collect())))
        assert sorted(row.report_date for row in warehouse.run_log.read().collect()) == sorted(row.report_date for row in listed.collect())
    assert stores[0] == stores[1]


def test_runs_leave_no_scratch_data(spark, sf0001, tmp_path):
    scratch = ensure_checkpoint_dir(spark)
    before = set(os.listdir(scratch))
    daily_run.daily_cost_report(spark, sf0001, DAY, NOW, warehouse_dir=str(tmp_path / "wh"))
    assert set(os.listdir(scratch)) == before


@pytest.mark.parametrize("now", ["2026-04-03T03:30:00+00:00", "2027-06-01T00:00:00+00:00"])
def test_expiry_rewrites_the_store_without_expired_items(spark, sf0001, tmp_path, now):
    store = daily_run.expire_history_job(spark, sf0001, now=now, warehouse_dir=str(tmp_path / "wh"))
    cutoff = int(dt.datetime.fromisoformat(now).timestamp())
    rows = store.collect()
    assert all(r["expires_at"] is None or r["expires_at"] > cutoff for r in rows)


def test_report_from_the_clean_table_equals_the_raw_path(spark, sf0001, tmp_path):
    from spendlens.plans.ingest import ingest_line_items, read_quarantine

    root = str(tmp_path / "ingest")
    first = ingest_line_items(spark, sf0001, warehouse_dir=root).count()
    again = ingest_line_items(spark, sf0001, warehouse_dir=root)
    assert first == again.count() == again.select("line_item_id").distinct().count()
    quarantined = read_quarantine(spark, root + "/quarantine")
    assert quarantined.where("reject_reason IS NULL").count() == 0
    raw = daily_run.daily_cost_report(spark, sf0001, DAY, NOW, warehouse_dir=str(tmp_path / "a"))
    from_clean = daily_run.daily_cost_report(
        spark, sf0001, DAY, NOW, warehouse_dir=str(tmp_path / "b"), clean_line_items=root + "/line_items"
    )
    assert _rows(raw) == _rows(from_clean)


def test_range_run_equals_one_day_runs(spark, sf001):
    base = report_run(spark, sf001, DAY)
    first, last = dt.date(2026, 3, 30), dt.date(2026, 4, 1)
    many = ReportRun(base.costs, base.active, first, base.now, last_date=last)
    for table, df in many.report_tables().items():
        singles = None
        for i in range(3):
            one = ReportRun(base.costs, base.active, first + dt.timedelta(days=i), base.now).report_tables()[table]
            singles = one if singles is None else singles.unionByName(one)
        assert _rows(df) == _rows(singles), table
    assert _rows(many.history_rows) == _rows(
        base.history_rows.unionByName(ReportRun(base.costs, base.active, first, base.now).history_rows)
        .unionByName(ReportRun(base.costs, base.active, dt.date(2026, 3, 31), base.now).history_rows)
    )


def test_contiguous_chunks():
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    assert daily_run.contiguous_chunks(days, 2) == [
        (dt.date(2026, 1, 1), dt.date(2026, 1, 2)),
        (dt.date(2026, 1, 3), dt.date(2026, 1, 3)),
        (dt.date(2026, 1, 5), dt.date(2026, 1, 6)),
        (dt.date(2026, 1, 9), dt.date(2026, 1, 9)),
    ]


def test_clean_table_run_loads_then_reports_like_the_raw_path(spark, sf0001, tmp_path):
    raw = daily_run.daily_cost_report(spark, sf0001, DAY, NOW, warehouse_dir=str(tmp_path / "raw"))
    root = str(tmp_path / "clean")
    first = _rows(daily_run.daily_cost_report_from_clean_table(spark, sf0001, DAY, NOW, warehouse_dir=root))
    again = _rows(daily_run.daily_cost_report_from_clean_table(spark, sf0001, DAY, NOW, warehouse_dir=root))
    assert first == again == _rows(raw)
    clean = spark.read.parquet(root + "/line_items")
    assert clean.count() == clean.select("line_item_id").distinct().count()


def test_stale_days_run_again_once(spark, sf0001, tmp_path):
    now = "2026-06-01T00:00:00+00:00"
    changes = daily_run.correct_stale_reports(spark, sf0001, now, str(tmp_path)).collect()
    assert changes and all(row["diff"] == row.current_cost - row.reported_cost != 0 for row in changes)
    # Recomputed for one day from the charges that its run could see.
    day = changes[0].report_date
    run = max((r for r in read_table(spark, sf0001, "run_log").collect() if r.report_date == day and r.status == "success"), key=lambda r: (r.started_at, r.run_id))
    items = read_table(spark, sf0001, "line_items").where(F.col("usage_date") == F.lit(day))
    seen = {(r.account_id, r.service): r.cost for r in daily_costs(items.where(F.col("loaded_at") <= F.lit(run.started_at))).collect()}
    current = {(r.account_id, r.service): r.cost for r in daily_costs(items).collect()}
    assert {(r.account_id, r.service): (r.reported_cost, r.current_cost) for r in changes if r.report_date == day} == {
        key: (seen.get(key, 0), cost) for key, cost in current.items() if seen.get(key, 0) != cost
    }
    logged = {row.report_date for row in daily_run.Warehouse(spark, str(tmp_path)).run_log.read().collect()}
    assert logged == {row.report_date for row in changes}
    assert daily_run.correct_stale_reports(spark, sf0001, now, str(tmp_path)).count() == 0


def test_stale_costs_shuffle_the_charges_once(spark, sf0001):
    stale = stale_report_costs(read_table(spark, sf0001, "line_items"), read_table(spark, sf0001, "run_log"))
    plan = stale._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(" in line and "account_id#" in line for line in plan.splitlines()) == 1


def test_stale_costs_meet_their_runs_without_a_shuffle(spark, sf0001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # as if the size of the log were overestimated
    try:
        stale = stale_report_costs(read_table(spark, sf0001, "line_items"), read_table(spark, sf0001, "run_log"))
        plan = stale._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stale_costs_of_odd_charges(spark):
    """Made-up charges: copies, null amounts, a day without a run and one whose run failed."""
    days = [dt.date(2026, 3, day) for day in (1, 2, 3)]
    early, run, late = (dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (4, 5, 6))
    items = line_items_frame(spark, [
        line_item(1, days[0], "a", "Copied", 5, loaded_at=early), line_item(1, days[0], "a", "Copied", 5, loaded_at=early),
        line_item(2, days[0], "a", "Late", 3, loaded_at=late), line_item(2, days[0], "a", "Late", 3, loaded_at=late),
        line_item(3, days[0], "a", "Free", None, loaded_at=late), line_item(4, days[0], "a", "Taxed", 9, record_type="Tax", loaded_at=late),
        line_item(5, days[0], "a", "Both", 2, record_type=None, loaded_at=run), line_item(6, days[0], "a", "Both", -1, loaded_at=late),
        line_item(7, days[1], "a", "Unreported", 4, loaded_at=late), line_item(8, days[2], "a", "Failed", 4, loaded_at=late),
    ])
    log = spark.createDataFrame([(1, days[0], "manual", "success", run, run, None, None), (2, days[2], "manual", "error", run, run, None, None)], RUN_LOG)
    rows = {row.service: tuple(row)[3:] for row in stale_report_costs(items, log).collect()}
    assert rows == {"Late": (0, 3, 3), "Both": (2, 1, -1)}
    assert stale_report_costs(items, log.where("run_id = 2")).collect() == []


def test_backfills_store_their_costs_by_day(spark, sf0001, tmp_path, monkeypatch):
    files = {}

    def look(run, *_):
        for row in run.costs.select(F.input_file_name().alias("file"), "date").collect():
            files.setdefault(row.file, []).append(row.date)

    monkeypatch.setattr(daily_run, "run_report_day", look)
    monkeypatch.setattr(daily_run.Warehouse, "read_report", lambda self, table, schema: spark.createDataFrame([], schema))
    daily_run.backfill_reports(spark, sf0001, "2026-03-31", "2026-04-01", NOW, warehouse_dir=str(tmp_path))
    assert files and all(days == sorted(days) for days in files.values())


def test_thresholds_count_the_insights_of_each_setting(spark, sf0001):
    rows = {(row.threshold, float(row.value)): row for row in tune_insight_thresholds(spark, sf0001, "2026-03-25", DAY).collect()}
    kept = backfill_summaries_job(spark, sf0001, "2026-03-25", DAY)
    assert len(rows) == 24
    for name, value, rules, config in (
        ("dod_usd", 5.0, ("dod_up", "dod_down"), ReportConfig()), ("anomaly_ratio", 4.0, ("anomaly",), ReportConfig(anomaly_multiplier=Decimal(4))),
        ("disappeared_usd", 0.5, ("disappeared",), ReportConfig(disappeared_min_daily_usd=Decimal("0.5"))),
    ):
        hits = [row.account_id for row in insight_feed(kept, config).where(F.col("rule").isin(*rules)).collect()]
        assert (rows[name, value].hits, rows[name, value].accounts) == (len(hits), len(set(hits)))


def test_each_logged_day_has_its_own_run(spark, sf0001, tmp_path):
    daily_run.backfill_reports(spark, sf0001, "2026-03-30", "2026-04-01", NOW, warehouse_dir=str(tmp_path / "wh"))
    log = daily_run.Warehouse(spark, str(tmp_path / "wh")).run_log.read().collect()
    assert len(log) == len({row.run_id for row in log}) == 3


def test_charge_loaded_during_a_run_is_corrected_later(spark, sf0001, tmp_path, monkeypatch):
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("account_pages", "cost_history", "run_log", "line_items"):
        (folder / f"{name}.parquet").symlink_to(os.path.join(sf0001, f"{name}.parquet"))
    account = jobs_active_accounts(spark, sf0001).first()["account_id"]
    write = daily_run.write_report_tables

    def slow_write(run, warehouse):
        """A charge made up for the test arrives after the costs were read and before they are reported."""
        result = write(run, warehouse)
        late = line_items_frame(spark, [line_item(1 << 40, dt.date(2026, 4, 1), account, "Late", 7, loaded_at=dt.datetime.now(dt.timezone.utc))])
        items = read_table(spark, sf0001, "line_items").unionByName(late)
        items.write.parquet(str(tmp_path / "late.parquet"))
        (folder / "line_items.parquet").unlink()
        (folder / "line_items.parquet").symlink_to(tmp_path / "late.parquet")
        return result

    monkeypatch.setattr(daily_run, "write_report_tables", slow_write)
    daily_run.daily_cost_report(spark, str(folder), DAY, NOW, warehouse_dir=str(tmp_path / "wh"))
    monkeypatch.undo()
    log = daily_run.Warehouse(spark, str(tmp_path / "wh")).run_log.read()
    stale = stale_report_costs(read_table(spark, str(folder), "line_items"), log).collect()
    assert [(row.service, row.diff) for row in stale] == [("Late", Decimal(7))]


def test_failure_within_a_chunk_repeats_no_finished_day(spark, sf0001, tmp_path, monkeypatch):
    root, bad = str(tmp_path / "wh"), dt.date(2026, 3, 31)
    upsert = daily_run.upsert_history

    def failing(warehouse, new):
        if new.where(F.col("date") == F.lit(bad)).count():
            raise RuntimeError("disk full")
        upsert(warehouse, new)

    monkeypatch.setattr(daily_run, "upsert_history", failing)
    with pytest.raises(RuntimeError):
        daily_run.backfill_reports(spark, sf0001, "2026-03-30", "2026-04-01", NOW, warehouse_dir=root)
    monkeypatch.undo()
    finished = lambda: {row.report_date for row in daily_run.Warehouse(spark, root).run_log.read().where("status = 'success'").collect()}
    assert finished() == {dt.date(2026, 3, 30)}
    daily_run.backfill_reports(spark, sf0001, "2026-03-30", "2026-04-01", NOW, warehouse_dir=root)
    log = daily_run.Warehouse(spark, root).run_log.read().where("status = 'success'").collect()
    assert sorted(row.report_date for row in log) == [dt.date(2026, 3, 30), bad, dt.date(2026, 4, 1)]
