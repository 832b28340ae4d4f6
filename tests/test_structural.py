"""Structural cases: relabelling, splicing, listings, populations, ties, digests and the history store."""

import datetime as dt
import json
from decimal import Decimal

from builders import T, accounts_frame, costs_frame, d, line_item, line_items_frame
from pyspark.sql import functions as F

from spendlens.functions.categories import usage_category
from spendlens.operators import costs as cst
from spendlens.operators import history as hist
from spendlens.operators.page_costs import splice_breakdown
from spendlens.plans.report import ReportRun
from spendlens.schemas import ACCOUNT_PAGES, COST_PAGES, HISTORY
from spendlens.sources.pages import active_accounts

UTC = dt.timezone.utc


def test_category_rules_first_match_and_case(spark):
    df = spark.createDataFrame(
        [("ebs:DataTransfer",), ("x-datatransfer-out",), ("EBSOptimized",), (None,)], "usage_type string"
    )
    got = [r[0] for r in df.select(usage_category("usage_type")).collect()]
    assert got == ["EC2 - Other (EBS Volumes)", "EC2 - Other (Data Transfers)", "EC2 - Other (Misc)",
                   "EC2 - Other (Misc)"]


def test_relabelling_collapses_categories_and_keeps_totals(spark):
    day = T
    rows = [
        line_item(1, day, "000000000001", "EC2 - Other", 3, usage_type="USE1-EBS:VolumeUsage.gp3"),
        line_item(2, day, "000000000001", "EC2 - Other", 4, usage_type="USE2-EBS:SnapshotUsage"),
        line_item(2, day, "000000000001", "EC2 - Other", 4, usage_type="USE2-EBS:SnapshotUsage"),  # re-delivered
        line_item(3, day, "000000000001", "EC2 - Other", None, usage_type=None),
        line_item(4, day, "000000000001", "Storage", 5, record_type=None),
        line_item(5, day, "000000000001", "Storage", 9, record_type="Tax"),
    ]
    items = line_items_frame(spark, rows)
    daily = {r["service"]: r["cost"] for r in cst.daily_costs(items).collect()}
    assert daily == {"EC2 - Other (EBS Volumes)": d(7), "EC2 - Other (Misc)": d(0), "Storage": d(5)}
    billed = {r["service"]: r["cost"] for r in cst.daily_service_costs(items).collect()}
    assert billed == {"EC2 - Other": d(7), "Storage": d(5)}


def _page(fetch_id, page_no, groups_by_day, payer="000000000001"):
    days = [
        ((start, None), [(keys, {"AmortizedCost": (amount, "USD")}) for keys, amount in groups], False)
        for start, groups in groups_by_day
    ]
    return (fetch_id, payer, page_no, dt.datetime(2026, 4, 3, 3, 30, tzinfo=UTC), days, None)


def test_splice_is_all_or_nothing_per_fetch(spark):
    cost = spark.createDataFrame([
        _page(1, 1, [("2026-04-01", [(["A", "EC2 - Other"], "10"), (["B", "EC2 - Other"], "5"), (["B", "S3"], "1E+0")])]),
        _page(2, 1, [("2026-04-01", [(["A", "EC2 - Other"], "10")])]),
        _page(2, 1, [("2026-04-01", [(["A", "EC2 - Other"], "10")])]),  # the same page saved twice
    ], COST_PAGES)
    usage = spark.createDataFrame([
        _page(1, 1, [("2026-04-01", [(["A", "USE1-EBS:VolumeUsage"], "6"), (["A", "NatGateway"], "4")])]),
        _page(2, 1, [("2026-04-01", [])]),
    ], COST_PAGES)
    got = {(r["fetch_id"], r["account_id"], r["service"]): r["cost"] for r in splice_breakdown(cost, usage).collect()}
    assert got == {
        (1, "A", "EC2 - Other (EBS Volumes)"): d(6),
        (1, "A", "EC2 - Other (Misc)"): d(4),
        (1, "B", "S3"): d(1),
        (2, "A", "EC2 - Other"): d(10),
    }


def _listing(listing_id, page_no, minute, entries):
    return (listing_id, "000000000001", page_no, dt.datetime(2026, 4, 1, 0, minute, tzinfo=UTC),
            [(i, n, s, None) for i, n, s in entries], None)


def test_current_listing_entry_decides_status_and_name(spark):
    pages = spark.createDataFrame([
        _listing(1, 1, 0, [("000000000001", "old", "ACTIVE"), ("000000000002", "b", "ACTIVE"),
                           ("000000000003", "c", None)]),
        _listing(1, 2, 0, [("000000000001", "renamed ", "ACTIVE"), ("000000000002", "b", "SUSPENDED")]),
        _listing(2, 1, 5, [("000000000004", "ÉQUIPE", "ACTIVE"), ("000000000004", "équipe", "ACTIVE")]),
    ], ACCOUNT_PAGES)
    got = {r["account_id"]: r["account_name"] for r in active_accounts(pages).collect()}
    assert got == {"000000000001": "renamed ", "000000000004": "équipe"}


def test_populations_lumps_and_inactive_accounts(spark):
    costs = costs_frame(spark, [
        (T, "000000000001", "Compute", 10),
        (T, "000000000002", "Compute", 5),  # not active: out of the report, in the org trend
        (T, "000000000003", "AWS Support (Business)", 100),  # lump only
        (T - dt.timedelta(days=2), "000000000001", "Compute", 1),
    ])
    active = accounts_frame(spark, [("000000000001", "one"), ("000000000003", "lump only")])
    run = ReportRun(costs, active, T)
    org = run.org_totals.collect()[0]
    assert org["day_cost"] == d(10) and org["account_count"] == 2
    trend = {r["date"]: r["cost"] for r in run.org_daily_trend.collect()}
    assert trend == {T: d(15), T - dt.timedelta(days=2): d(1)}  # not gap-filled
    summaries = {r["account_id"]: r for r in run.account_summary.collect()}
    assert summaries["000000000003"]["day_cost"] == d(0) and summaries["000000000003"]["service_count"] == 0
    history = run.history_rows.collect()
    assert {(r["account_id"], r["service"]) for r in history} == {
        ("000000000001", "Compute"), ("000000000002", "Compute"), ("000000000003", "AWS Support (Business)")}


def test_ties_break_by_account_id_and_service_name(spark):
    costs = costs_frame(spark, [
        (T, "000000000002", "b", 5), (T, "000000000001", "b", 3), (T, "000000000001", "a", 2),
    ])
    active = accounts_frame(spark, [("000000000001", "x"), ("000000000002", "y")])
    run = ReportRun(costs, active, T)
    ranks = {r["account_id"]: r["account_rank"] for r in run.ranked_accounts.collect()}
    assert ranks == {"000000000001": 1, "000000000002": 2}
    costs = costs_frame(spark, [(T, "000000000001", "b", 2), (T, "000000000001", "a", 2)])
    run = ReportRun(costs, active, T)
    from spendlens.operators.summary import rank_services
    assert [r["service"] for r in rank_services(run.kept).orderBy("service_rank").collect()] == ["a", "b"]


def test_digest_shows_five_services_then_total_of_all(spark):
    costs = costs_frame(spark, [(T, "000000000001", f"Service {i}", 1) for i in range(7)]
                        + [(T - dt.timedelta(days=1), "000000000001", "Service 0", 2)])
    active = accounts_frame(spark, [("000000000001", "x"), ("000000000002", "idle")])
    run = ReportRun(costs, active, T)
    lines = sorted(run.account_digest.collect(), key=lambda r: (r["account_id"], r["line_no"]))
    busy = [r for r in lines if r["account_id"] == "000000000001"]
    assert [r["line_no"] for r in busy] == [1, 2, 3, 4, 5, 6]
    assert busy[-1]["is_total"] and busy[-1]["service"] == "TOTAL" and busy[-1]["day_cost"] == 7.0
    assert busy[0]["line"] == f"{'Service 0':<26} {'$1.00':>11} {'-50.0%':>8} {'$0.10':>11} {'+900.0%':>8}"
    idle = [r for r in lines if r["account_id"] == "000000000002"]
    assert len(idle) == 1 and idle[0]["is_total"] and idle[0]["dod_pct"] is None
    assert idle[0]["line"].split()[-1] == "—"


def test_long_labels_are_shortened_to_fit(spark):
    name = "Managed Workflows for Data Movement – Enterprise Tier"
    costs = costs_frame(spark, [(T, "000000000001", name, 1234.5)])
    run = ReportRun(costs, accounts_frame(spark, [("000000000001", "x")]), T)
    first = [r for r in run.account_digest.collect() if r["line_no"] == 1][0]
    assert first["label"] == name[:25] + "…"
    assert "$1,234.50" in first["line"]


def test_documents_hold_trend_and_top_services(spark):
    costs = costs_frame(spark, [(T, "000000000001", "a", 3), (T - dt.timedelta(days=2), "000000000001", "a", 1)])
    active = accounts_frame(spark, [("000000000001", "x"), ("000000000002", "idle")])
    docs = {r["account_id"]: r for r in ReportRun(costs, active, T).account_documents.collect()}
    busy = json.loads(docs["000000000001"]["document"])
    assert [p["date"] for p in busy["trend"]] == [str(T - dt.timedelta(days=2)), str(T)]
    assert busy["top_services"][0]["service"] == "a"
    assert docs["000000000002"]["trend"] == [] and docs["000000000002"]["top_services"] == []


def _history_item(account, key_day, service, cost, written):
    return (account, f"{key_day}#{service}", dt.date.fromisoformat(key_day), service, Decimal(cost), written, None)


def test_upsert_replaces_equal_keys_and_keeps_others(spark):
    written = dt.datetime(2026, 4, 1, tzinfo=UTC)
    store = spark.createDataFrame([
        _history_item("000000000001", "2026-04-01", "a", "1", written),
        _history_item("000000000001", "2026-04-01", "b", "2", written),
    ], HISTORY)
    new = spark.createDataFrame([_history_item("000000000001", "2026-04-01", "a", "3", written)], HISTORY)
    merged = {r["history_key"]: r["cost"] for r in hist.merge_history(store, new).collect()}
    assert merged == {"2026-04-01#a": d(3), "2026-04-01#b": d(2)}
    again = {r["history_key"]: r["cost"] for r in hist.merge_history(hist.merge_history(store, new), new).collect()}
    assert again == merged
    empty = spark.createDataFrame([], HISTORY)
    assert sorted(hist.merge_history(store, empty).collect()) == sorted(store.collect())


def test_stored_precision_rounds_half_to_even(spark):
    df = spark.createDataFrame([(Decimal("0.0078125"),), (Decimal("0.0078135"),)], "c decimal(24,10)")
    assert [r[0] for r in df.select(hist.stored_cost(F.col("c"))).collect()] == [d("0.007812"), d("0.007814")]


def test_no_data_gives_typed_empty_outputs_and_a_zero_total(spark):
    run = ReportRun(cst.empty_costs(spark), accounts_frame(spark, []), T)
    rollup = run.account_rollup.collect()
    assert len(rollup) == 1 and rollup[0]["is_total"] and rollup[0]["day_cost"] == d(0)
    assert rollup[0]["dod_pct"] is None
    assert run.insight_feed.count() == 0 and run.history_rows.count() == 0
    assert run.org_totals.collect()[0]["account_count"] == 0
