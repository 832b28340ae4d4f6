"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from functools import partial

import pytest
from frames import assert_same_rows, duck_connection, duck_rows

from spendlens.plans import daily_run, ingest, jobs
from spendlens.plans.reference_sql import oracle_queries
from spendlens.streaming import daily_costs as stream_costs
from spendlens.streaming import history as stream_history

DAY = "2026-04-01"
NOW = "2026-04-03T03:30:00+00:00"
FIRST, LAST = "2026-03-26", "2026-04-01"
RESUME_FIRST, RESUME_LAST = "2026-02-01", "2026-04-01"

JOBS = {
    "run_log_report": jobs.run_log_report,
    "monthly_statement": jobs.monthly_statement,
    "check_saved_fetches": jobs.check_saved_fetches,
    "daily_costs": jobs.daily_costs,
    "daily_service_costs": jobs.daily_service_costs,
    "daily_usage_costs": jobs.daily_usage_costs,
    "usage_category_costs": jobs.usage_category_costs,
    "categorize_usage": jobs.categorize_usage,
    "exclude_record_types": jobs.exclude_record_types,
    "lookback_window": partial(jobs.lookback_window, report_date=DAY),
    "exclude_lump_services": jobs.exclude_lump_services,
    "active_accounts": jobs.active_accounts,
    "scan_cost_pages": jobs.scan_cost_pages,
    "scan_usage_pages": jobs.scan_usage_pages,
    "conform_costs": jobs.conform_costs,
    "splice_breakdown": jobs.splice_breakdown,
    "daily_costs_from_pages": jobs.daily_costs_from_pages,
    "reconcile_page_and_line_costs": jobs.reconcile_page_and_line_costs,
    "page_restatements": jobs.page_restatements,
    "history_rows": partial(jobs.history_rows, report_date=DAY, now=NOW),
    "upsert_history": partial(daily_run.upsert_history_job, report_date=DAY, now=NOW),
    "expire_history": partial(daily_run.expire_history_job, now=NOW),
    "history_account_trend": partial(jobs.history_account_trend, now=NOW),
    "inactive_account_costs": partial(jobs.inactive_account_costs, report_date=DAY),
    "resume_missing_report_days": partial(jobs.resume_missing_report_days, first=RESUME_FIRST, last=RESUME_LAST),
    "backfill_summaries": partial(jobs.backfill_summaries, first=FIRST, last=LAST),
    "ingest_line_items": ingest.ingest_line_items,
    "stream_daily_costs": stream_costs.stream_daily_costs,
    "incremental_history": stream_history.incremental_history,
}
for _name in (
    "report_day_cost", "previous_day_cost", "trailing_avg_30d", "trailing_avg_90d", "prior_30d_sum",
    "service_summary", "drop_idle_services", "rank_services", "top_services", "share_of_day", "account_totals",
    "account_summary", "org_totals", "rank_accounts", "account_rollup", "org_headline", "cost_deltas",
    "account_service_table", "org_daily_trend", "account_daily_trend", "insight_candidates", "dod_moves",
    "baseline_anomalies", "appeared_services", "disappeared_services", "accounts_with_insights", "insight_counts",
):
    JOBS[_name] = partial(getattr(jobs, _name), report_date=DAY)

SQL = oracle_queries(
    report_date=DAY, now=NOW, first=FIRST, last=LAST, resume_first=RESUME_FIRST, resume_last=RESUME_LAST
)


def test_every_reference_query_has_a_job():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    columns, rows = duck_rows(duck_connection(sf001), SQL[name])
    assert_same_rows(df.columns, df.collect(), columns, rows, name)


@pytest.mark.parametrize(
    "name", ["daily_costs", "service_summary", "active_accounts", "insight_counts", "daily_costs_from_pages",
             "incremental_history", "account_rollup", "resume_missing_report_days"]
)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = JOBS[name](spark, odd)
    columns, rows = duck_rows(duck_connection(odd), SQL[name])
    assert_same_rows(df.columns, df.collect(), columns, rows, name)
