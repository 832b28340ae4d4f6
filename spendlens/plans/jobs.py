"""Report jobs over a folder of billing tables.

Every job takes a session and the folder holding the input tables, plus its
parameters, and returns a DataFrame. ``report_date`` defaults to UTC today
minus the report lag and ``now`` to the scheduled run time of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendlens.config import DEFAULT_CONFIG, ReportConfig, resolve_now, resolve_report_date
from spendlens.operators import audit
from spendlens.operators import costs as cst
from spendlens.operators import history as hist
from spendlens.operators import insights as ins
from spendlens.operators import outputs as out
from spendlens.operators import planning
from spendlens.operators import summary as summ
from spendlens.operators import trends
from spendlens.plans.report import ReportRun
from spendlens.session import checkpointed
from spendlens.sources import pages as pg
from spendlens.sources.store import staged
from spendlens.sources.tables import read_table

DateLike = dt.date | str | None
TimeLike = dt.datetime | str | None


def report_run(
    spark: SparkSession,
    data_dir: str,
    report_date: DateLike = None,
    now: TimeLike = None,
    config: ReportConfig = DEFAULT_CONFIG,
) -> ReportRun:
    """The lazy report plan of one day from the line items and account listings in ``data_dir``."""
    day = resolve_report_date(report_date, config)
    return ReportRun.from_line_items(
        read_table(spark, data_dir, "line_items"),
        read_table(spark, data_dir, "account_pages"),
        day,
        resolve_now(now, day) if now is not None else None,
        config,
    )


# --- line items -------------------------------------------------------------


def lookback_window(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Line items of the 95-day lookback ending on the report day, unchanged."""
    day = resolve_report_date(report_date)
    return cst.lookback_window(read_table(spark, data_dir, "line_items"), day)


def exclude_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items without tax, refund and credit rows."""
    items = read_table(spark, data_dir, "line_items")
    return cst.exclude_record_types(items).select(
        "line_item_id", "usage_date", "account_id", "service", "usage_type", "record_type", "amount"
    )


def categorize_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct usage types of the catch-all service with their display category."""
    return cst.categorize_usage(read_table(spark, data_dir, "line_items"))


def daily_service_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost per account and service as billed."""
    return cst.daily_service_costs(read_table(spark, data_dir, "line_items"))


def daily_usage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost of the catch-all service per account and usage type."""
    return cst.daily_usage_costs(read_table(spark, data_dir, "line_items"))


def usage_category_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cost of the catch-all service per account and display category."""
    return cst.usage_category_costs(read_table(spark, data_dir, "line_items"))


def daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unique daily fact table over all line items."""
    return cst.daily_costs(read_table(spark, data_dir, "line_items"))


def exclude_lump_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact table without monthly lump services."""
    return cst.exclude_lump_services(daily_costs(spark, data_dir))


# --- account listings and pages ----------------------------------------------


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose current listing status is ACTIVE."""
    return pg.active_accounts(read_table(spark, data_dir, "account_pages"))


def scan_cost_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved cost pages flattened to one row per group."""
    return pg.scan_cost_pages(read_table(spark, data_dir, "cost_pages"))


def scan_usage_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved usage-type pages flattened to one row per group."""
    return pg.scan_usage_pages(read_table(spark, data_dir, "usage_pages"))


def conform_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened cost pages in the fixed fact schema."""
    return cst.conform_costs(scan_cost_pages(spark, data_dir))


# --- one report day ------------------------------------------------------------


def report_day_cost(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per active account and service, the cost on T."""
    run = report_run(spark, data_dir, report_date)
    return summ.report_day_cost(run.report_costs, run.report_date)


def previous_day_cost(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per active account and service, the cost on T-1."""
    run = report_run(spark, data_dir, report_date)
    return summ.previous_day_cost(run.report_costs, run.report_date)


def trailing_avg_30d(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per active account and service, the 30-day average including T."""
    run = report_run(spark, data_dir, report_date)
    return summ.trailing_avg_30d(run.report_costs, run.report_date)


def trailing_avg_90d(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per active account and service, the 90-day average including T."""
    run = report_run(spark, data_dir, report_date)
    return summ.trailing_avg_90d(run.report_costs, run.report_date)


def prior_30d_sum(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per active account and service, the sum over the 30 days before T."""
    run = report_run(spark, data_dir, report_date)
    return summ.prior_30d_sum(run.report_costs, run.report_date)


def service_summary(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """The five measures of T per active account and service."""
    return report_run(spark, data_dir, report_date).service_summary


def drop_idle_services(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """The service summary without idle services."""
    return report_run(spark, data_dir, report_date).kept


def account_totals(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per account with kept services, its four totals."""
    return summ.account_totals(report_run(spark, data_dir, report_date).kept)


def account_summary(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """One named row per active account with its totals for T."""
    return report_run(spark, data_dir, report_date).account_summary


def rank_services(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Kept services numbered per account by cost on T."""
    return summ.rank_services(report_run(spark, data_dir, report_date).kept)


def share_of_day(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Kept services with their percent of the account's cost on T."""
    return summ.share_of_day(report_run(spark, data_dir, report_date).kept)


def top_services(spark: SparkSession, data_dir: str, report_date: DateLike = None, n: int = DEFAULT_CONFIG.services_per_table) -> DataFrame:
    """The first ``n`` services per account by cost on T."""
    return summ.top_services(report_run(spark, data_dir, report_date).kept, n)


def rank_accounts(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Active accounts ranked by their cost on T."""
    return report_run(spark, data_dir, report_date).ranked_accounts


def org_totals(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Organization totals of T; always one row."""
    return report_run(spark, data_dir, report_date).org_totals


def org_headline(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """The report header figures of T."""
    return summ.org_headline(report_run(spark, data_dir, report_date).org_totals)


def account_rollup(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Summary table rows: active accounts, then TOTAL."""
    return report_run(spark, data_dir, report_date).account_rollup


def cost_deltas(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Percent changes with direction at service, account and org level."""
    run = report_run(spark, data_dir, report_date)
    return out.cost_deltas(run.kept, run.account_summary, run.org_totals)


def org_daily_trend(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Organization cost per day over the 30 days ending T."""
    return report_run(spark, data_dir, report_date).org_daily_trend


def account_daily_trend(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Each active account's cost per day over the 30 days ending T."""
    return report_run(spark, data_dir, report_date).account_daily_trend


def account_service_table(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Each active account's top services with changes and share."""
    run = report_run(spark, data_dir, report_date)
    return out.account_service_table(run.kept, run.active, run.config.services_per_table)


def account_digest(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """The chat table lines of each active account."""
    return report_run(spark, data_dir, report_date).account_digest


def account_documents(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """One chart document per active account."""
    return report_run(spark, data_dir, report_date).computed_once().account_documents


def insight_candidates(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Kept summary rows of accounts whose cost on T is not zero."""
    return ins.insight_candidates(report_run(spark, data_dir, report_date).kept)


def dod_moves(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Day-over-day moves of at least 30 % and $5."""
    return ins.dod_moves(report_run(spark, data_dir, report_date).kept)


def baseline_anomalies(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Costs at least twice the 30-day average and $5."""
    return ins.baseline_anomalies(report_run(spark, data_dir, report_date).kept)


def appeared_services(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Services that appeared on T."""
    return ins.appeared_services(report_run(spark, data_dir, report_date).kept)


def disappeared_services(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Services that disappeared on T."""
    return ins.disappeared_services(report_run(spark, data_dir, report_date).kept)


def insight_feed(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """All insights of T in feed order."""
    return report_run(spark, data_dir, report_date).insight_feed


def top_insights(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """The first six insights per account."""
    run = report_run(spark, data_dir, report_date)
    return ins.top_insights(run.insight_feed, run.config.insights_per_digest)


def accounts_with_insights(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Account summaries of accounts with insights, with their count."""
    run = report_run(spark, data_dir, report_date)
    return ins.accounts_with_insights(run.account_summary, run.insight_feed)


def insight_counts(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Per rule: hits, accounts and gate-suppressed hits."""
    run = report_run(spark, data_dir, report_date)
    return ins.insight_counts(run.kept, run.report_date, run.config)


def insight_digest(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """The chat insight block per account with insights."""
    run = report_run(spark, data_dir, report_date)
    return ins.insight_digest(run.ranked_accounts, run.insight_feed, run.config.insights_per_digest)


# --- history -----------------------------------------------------------------


def history_rows(spark: SparkSession, data_dir: str, report_date: DateLike = None, now: TimeLike = None) -> DataFrame:
    """The history slice of T."""
    return report_run(spark, data_dir, report_date, now).history_rows


def history_account_trend(spark: SparkSession, data_dir: str, now: TimeLike = None, report_date: DateLike = None) -> DataFrame:
    """Daily cost per account from the live history store."""
    clock = resolve_now(now, resolve_report_date(report_date)) if now is not None or report_date is not None else resolve_now(None)
    return trends.history_account_trend(read_table(spark, data_dir, "cost_history"), clock)


# --- saved pages and audits ----------------------------------------------------


def splice_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch, the catch-all service replaced by its usage categories."""
    from spendlens.operators.page_costs import splice_breakdown as splice

    return splice(read_table(spark, data_dir, "cost_pages"), read_table(spark, data_dir, "usage_pages"))


def daily_costs_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact table from the newest covering fetch of each organization-day."""
    from spendlens.operators.page_costs import daily_costs_from_pages as from_pages

    return from_pages(read_table(spark, data_dir, "cost_pages"), read_table(spark, data_dir, "usage_pages"))


def page_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily costs a later fetch restated."""
    from spendlens.operators.page_costs import page_restatements as restated

    return restated(read_table(spark, data_dir, "cost_pages"))


def reconcile_page_and_line_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where page-based and line-item daily costs disagree."""
    from spendlens.operators.audit import reconcile_page_and_line_costs as reconcile

    return reconcile(daily_costs_from_pages(spark, data_dir), read_table(spark, data_dir, "line_items"))


def inactive_account_costs(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Spend on T of accounts the report leaves out."""
    from spendlens.operators.audit import inactive_account_costs as left_out

    day = resolve_report_date(report_date)
    items = cst.in_days(read_table(spark, data_dir, "line_items"), day, day, "usage_date")
    status = pg.account_status(read_table(spark, data_dir, "account_pages"))
    return left_out(cst.daily_costs(items), status, day)


def resume_missing_report_days(spark: SparkSession, data_dir: str, first: DateLike, last: DateLike) -> DataFrame:
    """Report days in ``first..last`` without a successful run."""
    from spendlens.operators.audit import resume_missing_report_days as missing

    return missing(read_table(spark, data_dir, "run_log"), resolve_report_date(first), resolve_report_date(last))


def backfill_summaries(spark: SparkSession, data_dir: str, first: DateLike, last: DateLike) -> DataFrame:
    """The kept service summary of every report day in ``first..last``."""
    from spendlens.operators.windows import backfill_summaries as summaries

    first_day, last_day = resolve_report_date(first), resolve_report_date(last)
    span_first = first_day - dt.timedelta(days=DEFAULT_CONFIG.lookback_days - 1)
    items = cst.in_days(read_table(spark, data_dir, "line_items"), span_first, last_day, "usage_date")
    active = pg.active_accounts(read_table(spark, data_dir, "account_pages"))
    return summaries(cst.daily_costs(items), active, first_day, last_day)


def tune_insight_thresholds(
    spark: SparkSession, data_dir: str, first: DateLike, last: DateLike, factors: tuple[str, ...] = ("0.5", "1", "2", "4")
) -> DataFrame:
    """Insights that each alert threshold would have raised over ``first..last`` at other settings."""
    return ins.threshold_hits(backfill_summaries(spark, data_dir, first, last), factors)


def run_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of the daily runs with durations and each report day's latest status."""
    return audit.run_log_report(read_table(spark, data_dir, "run_log"))


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's monthly bill by kind of charge."""
    return audit.monthly_statement(read_table(spark, data_dir, "line_items"))


def check_saved_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of the saved fetches and agreement of their usage breakdowns."""
    return audit.check_saved_fetches(read_table(spark, data_dir, "cost_pages"), read_table(spark, data_dir, "usage_pages"))


def explain_insights(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """Every insight of T split into the usage types and record types that moved it."""
    day = resolve_report_date(report_date)
    return planning.explain_insights(read_table(spark, data_dir, "line_items"), report_run(spark, data_dir, day).insight_feed, day)


def find_lump_services(spark: SparkSession, data_dir: str, first_month: str, last_month: str) -> DataFrame:
    """How often each service was billed in one lump a month over the months ``YYYY-MM``, and what it raises.

    The daily costs are used twice, so they are stored while the few rows of the result are computed.
    """
    first, next_month = (dt.date.fromisoformat(f"{month}-01") for month in (first_month, last_month))
    last = (next_month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    items = cst.in_days(read_table(spark, data_dir, "line_items"), first - dt.timedelta(days=DEFAULT_CONFIG.lookback_days - 1), last, "usage_date")
    with staged(cst.daily_costs(items), "daily-costs") as costs:
        return checkpointed(planning.find_lump_services(costs, active_accounts(spark, data_dir), first, last))


def forecast_month_end(spark: SparkSession, data_dir: str, report_date: DateLike = None) -> DataFrame:
    """What each active account will have cost at the end of T's month."""
    day = resolve_report_date(report_date)
    items = cst.in_days(read_table(spark, data_dir, "line_items"), day - dt.timedelta(days=62), day, "usage_date")
    return planning.forecast_month_end(cst.daily_costs(items), active_accounts(spark, data_dir), day)


def tune_report_lag(
    spark: SparkSession, data_dir: str, first: DateLike, last: DateLike, lags: tuple[int, ...] = (1, 2, 3, 5, 7, 14)
) -> DataFrame:
    """How complete and how right the reports of ``first..last`` would have been at other lags."""
    first_day, last_day = resolve_report_date(first), resolve_report_date(last)
    items = cst.in_days(read_table(spark, data_dir, "line_items"), first_day - dt.timedelta(days=DEFAULT_CONFIG.lookback_days - 1), last_day, "usage_date")
    return planning.tune_report_lag(items, active_accounts(spark, data_dir), first_day, last_day, lags)
