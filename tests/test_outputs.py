"""Report outputs checked against plain-Python versions built from the summary rows."""

import json

import pytest

from spendlens.operators import insights as ins
from spendlens.operators import outputs as out
from spendlens.plans.jobs import report_run

DAY = "2026-04-01"


@pytest.fixture(scope="module")
def run(spark, sf001):
    return report_run(spark, sf001, DAY)


def _pct(a, b):
    return None if b == 0 else (float(a) - float(b)) / float(b) * 100


def _pct_text(p):
    return "—" if p is None else f"{p:+.1f}%"


def _label(name):
    return name if len(name) <= 26 else name[:25] + "…"


def test_digest_lines_match_python_formatting(run):
    kept = run.kept.collect()
    summaries = {r["account_id"]: r for r in run.account_summary.collect()}
    expected = {}
    for account, summary in summaries.items():
        services = sorted((r for r in kept if r["account_id"] == account), key=lambda r: (-r["day_cost"], r["service"]))
        lines = [(r["service"], r["day_cost"], r["prev_cost"], r["avg_30d"]) for r in services[:5]]
        lines.append(("TOTAL", summary["day_cost"], summary["prev_cost"], summary["avg_30d"]))
        for n, (service, day, prev, avg30) in enumerate(lines, start=1):
            dod, vs30 = _pct(day, prev), (None if avg30 == 0 else (float(day) - avg30) / avg30 * 100)
            text = (f"{_label(service):<26} {f'${float(day):,.2f}':>11} {_pct_text(dod):>8} "
                    f"{f'${avg30:,.2f}':>11} {_pct_text(vs30):>8}")
            expected[(account, n)] = text
    got = {(r["account_id"], r["line_no"]): r["line"] for r in run.account_digest.collect()}
    assert got == expected


def test_top_insights_and_digest_follow_the_feed(run):
    feed = run.insight_feed.collect()
    by_account = {}
    for r in sorted(feed, key=lambda r: (r["account_id"], r["seq"])):
        by_account.setdefault(r["account_id"], []).append(r)
    top = ins.top_insights(run.insight_feed).collect()
    assert sorted((r["account_id"], r["seq"]) for r in top) == sorted(
        (a, r["seq"]) for a, rows in by_account.items() for r in rows[:6])
    ranks = {r["account_id"]: r["account_rank"] for r in run.ranked_accounts.collect()}
    digest = {r["account_id"]: r for r in ins.insight_digest(run.ranked_accounts, run.insight_feed).collect()}
    assert set(digest) == set(by_account)
    for account, rows in by_account.items():
        assert digest[account]["rules"] == [r["rule"] for r in rows[:6]]
        assert digest[account]["messages"] == [r["message"] for r in rows[:6]]
        assert digest[account]["insight_count"] == len(rows)
        assert digest[account]["account_rank"] == ranks[account]
    for r in feed:
        assert r["service"] in r["message"]


def test_a_service_raises_at_most_three_insights(run):
    counts = {}
    for r in run.insight_feed.collect():
        counts[(r["account_id"], r["service"])] = counts.get((r["account_id"], r["service"]), 0) + 1
    assert counts and max(counts.values()) <= 3


def test_documents_match_their_arrays(run):
    trend = {}
    for r in run.account_daily_trend.collect():
        trend.setdefault(r["account_id"], []).append((str(r["date"]), float(r["cost"])))
    for doc in run.account_documents.collect():
        parsed = json.loads(doc["document"])
        assert parsed["account_id"] == doc["account_id"] and parsed["account_name"] == doc["account_name"]
        assert [(p["date"], p["cost"]) for p in parsed["trend"]] == sorted(trend.get(doc["account_id"], []))
        assert [s["service"] for s in parsed["top_services"]] == [s["service"] for s in doc["top_services"]]
        assert len(doc["top_services"]) <= 15


def test_shares_of_an_account_sum_to_100(run):
    from spendlens.operators.summary import share_of_day

    sums = {}
    for r in share_of_day(run.kept).collect():
        if r["share"] is not None:
            sums[r["account_id"]] = sums.get(r["account_id"], 0.0) + r["share"]
    assert sums and all(abs(v - 100.0) < 1e-6 for v in sums.values())


def test_service_table_keeps_at_most_fifteen_per_account(run):
    rows = out.account_service_table(run.kept, run.active).collect()
    per = {}
    for r in rows:
        per.setdefault(r["account_id"], []).append(r["service_rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 15 for v in per.values())
