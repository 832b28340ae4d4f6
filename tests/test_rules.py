"""Window edges and alert-rule boundaries on one account built in the test."""

import datetime as dt

import pytest
from builders import T, accounts_frame, costs_frame, d, spec_rows

from spendlens.operators import insights as ins
from spendlens.operators.summary import share_of_day
from spendlens.plans.report import ReportRun

ACCOUNT = "000000000042"

# service: (cost spec, day_cost, prev_cost, sum_30d, sum_90d, prior_sum, expected rules or None if dropped)
CASES = {
    "steady": ("0-89:10", 10, 10, 300, 900, 300, []),
    "dod_pct_edge": ("0:26 1-89:20", 26, 20, 606, 1806, 600, ["dod_up"]),
    "dod_abs_edge": ("0:15 1-89:10", 15, 10, 305, 905, 300, ["dod_up"]),
    "dod_small": ("0:14.99 1-89:10", "14.99", 10, "304.99", "904.99", 300, []),
    "dod_low_pct": ("0:129 1-89:100", 129, 100, 3029, 9029, 3000, []),
    "anomaly_edge": ("0:29 1-29:14", 29, 14, 435, 435, 406, ["dod_up", "anomaly"]),
    "new_big": ("0:5", 5, 0, 5, 5, 0, ["anomaly", "appeared"]),
    "new_edge": ("0:1", 1, 0, 1, 1, 0, ["appeared"]),
    "new_small": ("0:0.99", "0.99", 0, "0.99", "0.99", 0, []),
    "three_hits": ("0:10 1:0.005", 10, "0.005", "10.005", "10.005", "0.005", ["dod_up", "anomaly", "appeared"]),
    "not_new": ("0:2 30:0.01", 2, 0, 2, "2.01", "0.01", []),
    "returned": ("0:2 31:100", 2, 0, 2, 102, 0, ["appeared"]),
    "gone": ("1-30:10", 0, 10, 290, 300, 300, ["dod_down", "disappeared"]),
    "gone_edge": ("30:30", 0, 0, 0, 30, 30, ["disappeared"]),
    "not_gone": ("0:0.01 1-30:2", "0.01", 2, "58.01", "60.01", 60, []),
    "negative_prev": ("0:10 1:-10", 10, -10, 0, 0, -10, ["appeared"]),
    "float_edge": ("0:8.2 1-89:3.2", "8.2", "3.2", 101, 293, 96, ["dod_up", "anomaly"]),
    "buffer_only": ("90-94:50", 0, 0, 0, 0, 0, None),
    "cancels": ("5:7 6:-7", 0, 0, 0, 0, 0, None),
    "hist_only": ("30:60 40:-60", 0, 0, 0, 0, 60, None),
}


@pytest.fixture(scope="module")
def run(spark):
    rows = []
    for service, (spec, *_rest) in CASES.items():
        for age, amount in spec_rows(spec):
            rows.append((T - dt.timedelta(days=age), ACCOUNT, service, amount))
    costs = costs_frame(spark, rows)
    active = accounts_frame(spark, [(ACCOUNT, "edge cases")])
    return ReportRun(costs, active, T)


def test_measures_and_idle_filter(run):
    summary = {r["service"]: r for r in run.service_summary.collect()}
    kept = {r["service"] for r in run.kept.collect()}
    assert "buffer_only" not in summary  # no row inside T-89..T
    for service, (_spec, day, prev, s30, s90, prior, rules) in CASES.items():
        if service == "buffer_only":
            assert service not in kept
            continue
        row = summary[service]
        assert row["day_cost"] == d(day), service
        assert row["prev_cost"] == d(prev), service
        assert row["sum_30d"] == d(s30), service
        assert row["sum_90d"] == d(s90), service
        assert row["prior_sum"] == d(prior), service
        assert row["avg_30d"] == pytest.approx(float(d(s30)) / 30)
        assert row["avg_90d"] == pytest.approx(float(d(s90)) / 90)
        assert (service in kept) == (rules is not None), service


def test_rules_fire_exactly_at_their_boundaries(run):
    feed = run.insight_feed.collect()
    got = {}
    for r in sorted(feed, key=lambda r: r["seq"]):
        got.setdefault(r["service"], []).append(r["rule"])
    for service, (*_rest, rules) in CASES.items():
        assert got.get(service, []) == (rules or []), service


def test_feed_order_follows_service_rank_then_rule(run):
    feed = sorted(run.insight_feed.collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in feed] == list(range(1, len(feed) + 1))
    kept = sorted(run.kept.collect(), key=lambda r: (-r["day_cost"], r["service"]))
    position = {r["service"]: i for i, r in enumerate(kept)}
    order = {"dod_up": 1, "dod_down": 1, "anomaly": 2, "appeared": 3, "disappeared": 3}
    keys = [(position[r["service"]], order[r["rule"]]) for r in feed]
    assert keys == sorted(keys)


def test_insight_values(run):
    rows = {(r["service"], r["rule"]): r for r in run.insight_feed.collect()}
    dod = rows[("dod_pct_edge", "dod_up")]
    assert dod["value"] == d(26) and dod["baseline"] == 20.0 and dod["magnitude"] == pytest.approx(30.0)
    anomaly = rows[("anomaly_edge", "anomaly")]
    assert anomaly["baseline"] == pytest.approx(14.5) and anomaly["magnitude"] == pytest.approx(2.0)
    gone = rows[("gone", "disappeared")]
    assert gone["baseline"] == pytest.approx(10.0) and gone["magnitude"] is None
    appeared = rows[("new_edge", "appeared")]
    assert appeared["baseline"] is None and appeared["magnitude"] is None
    assert "new_edge" in appeared["message"]


def test_zero_total_account_raises_nothing(spark):
    rows = [(T - dt.timedelta(days=a), "000000000007", "gone", amt) for a, amt in spec_rows("1-30:10")]
    rows += [(T - dt.timedelta(days=a), "000000000008", "gone", amt) for a, amt in spec_rows("1-30:10 0:-1")]
    run = ReportRun(
        costs_frame(spark, rows),
        accounts_frame(spark, [("000000000007", "zero"), ("000000000008", "negative")]),
        T,
    )
    by_account = {}
    for r in run.insight_feed.collect():
        by_account.setdefault(r["account_id"], []).append(r["rule"])
    assert "000000000007" not in by_account
    assert sorted(by_account["000000000008"]) == ["disappeared", "dod_down"]
    counts = {r["rule"]: r for r in ins.insight_counts(run.kept, T).collect()}
    assert counts["dod_down"]["suppressed"] == 1 and counts["disappeared"]["suppressed"] == 1
    assert counts["dod_down"]["hits"] == 1 and counts["appeared"]["hits"] == 0
    share = {r["account_id"]: r["share"] for r in share_of_day(run.kept).collect()}
    assert share["000000000007"] is None
