"""Checks around the report: left-out spend, source agreement, missed runs, late charges and the monthly bill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import BREAKDOWN_SERVICE, DEFAULT_CONFIG, ReportConfig
from spendlens.functions.categories import relabelled_service
from spendlens.functions.money import exact_sum, money
from spendlens.operators.costs import daily_costs, distinct_charges, exclude_record_types
from spendlens.operators.summary import report_days
from spendlens.sources.pages import page_days, scan_cost_pages, scan_usage_pages


def inactive_account_costs(costs: DataFrame, status: DataFrame, report_date: dt.date) -> DataFrame:
    """Spend on T of accounts the report leaves out (current status not ACTIVE, or never listed).

    ``costs`` is the daily fact table of all accounts; ``status`` is each listed
    account's current entry (``account_id, status``).
    """
    day = costs.where(F.col("date") == F.lit(report_date)).groupBy("account_id").agg(
        exact_sum("cost").alias("day_cost")
    )
    listed = status.select("account_id", "status", F.lit(True).alias("listed"))
    joined = day.join(listed, "account_id", "left")
    return joined.where(
        F.col("listed").isNull() | F.col("status").isNull() | (F.col("status") != F.lit("ACTIVE"))
    ).select(
        F.lit(report_date).alias("report_date"),
        "account_id",
        "status",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "day_cost",
    )


def resume_missing_report_days(run_log: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Report days in ``first..last`` without a successful run, with attempts and the latest status."""
    days = report_days(run_log.sparkSession, first, last)
    per_day = run_log.where(F.col("report_date").between(F.lit(first), F.lit(last))).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("started_at", "run_id", "status")).alias("latest"),
        F.max(F.coalesce(F.col("status") == F.lit("success"), F.lit(False))).alias("succeeded"),
    )
    joined = days.join(per_day, "report_date", "left")
    return joined.where(~F.coalesce(F.col("succeeded"), F.lit(False))).select(
        "report_date",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("latest.status").alias("last_status"),
    )


def reconcile_page_and_line_costs(
    page_costs: DataFrame, items: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keys where daily costs from saved pages and from line items disagree.

    Scope is every (organization, day) the pages cover. The line side is
    restricted to that scope before its aggregation, then both sides meet in
    one full outer join on (organization, day, account, service).
    """
    scope = page_costs.select("payer_account_id", "date").distinct()
    line_items = items.withColumnRenamed("usage_date", "date").join(scope, ["payer_account_id", "date"], "left_semi")
    line_side = daily_costs(
        line_items.withColumnRenamed("date", "usage_date"), config, group_by_payer=True
    ).withColumnRenamed("cost", "line_cost")
    page_side = page_costs.groupBy("payer_account_id", "date", "account_id", "service").agg(
        exact_sum("cost").alias("page_cost")
    )
    keys = ["payer_account_id", "date", "account_id", "service"]
    joined = line_side.join(page_side, keys, "full_outer")
    line_cost = F.coalesce(F.col("line_cost"), money(F.lit(0)))
    page_cost = F.coalesce(F.col("page_cost"), money(F.lit(0)))
    return joined.select(*keys, line_cost.alias("line_cost"), page_cost.alias("page_cost")).where(
        F.col("line_cost") != F.col("page_cost")
    ).withColumn("diff", money(F.col("page_cost") - F.col("line_cost")))


def run_log_report(run_log: DataFrame) -> DataFrame:
    """Every run with its duration in seconds and the status of its report day's latest-started run.

    Both are null where the run concerned died before it could log an end.
    """
    day = Window.partitionBy("report_date")
    latest = F.max(F.struct("started_at", "run_id", "status")).over(day)
    duration = F.col("finished_at").cast("double") - F.col("started_at").cast("double")
    return run_log.select(
        "run_id", "report_date", "trigger", "status", "started_at", "finished_at", F.round(duration, 6).alias("duration_s"),
        latest["status"].alias("latest_status"), "report_url", "error",
    )


def monthly_statement(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each account's bill per month and payer, split into everyday and lump services, tax, refunds and credits.

    Every charge counts once and in one column; a column without charges is 0.
    """
    columns = ["line_item_id", "usage_date", "payer_account_id", "account_id", "currency", "service", "record_type", "amount"]
    record_type, lump = F.coalesce("record_type", F.lit("")), F.col("service").isin(*config.lump_services)
    usual = ~record_type.isin("Tax", "Refund", "Credit")
    parts = {
        "everyday_cost": usual & ~lump, "lump_cost": usual & lump,
        "tax": record_type == "Tax", "refund": record_type == "Refund", "credit": record_type == "Credit",
    }
    keys = [F.trunc("usage_date", "month").alias("month"), "payer_account_id", "account_id", "currency"]
    sums = [exact_sum(F.when(condition, F.col("amount"))).alias(name) for name, condition in parts.items()]
    return distinct_charges(items.select(*columns)).groupBy(*keys).agg(*sums, exact_sum("amount").alias("total"))


def stale_report_costs(items: DataFrame, run_log: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily costs that charges loaded after the day's latest successful run have changed since."""
    runs = run_log.where(F.col("status") == F.lit("success")).groupBy("report_date").agg(
        F.max(F.struct("started_at", "run_id"))["started_at"].alias("reported_at")
    )
    charges = exclude_record_types(items, config).select(
        "line_item_id", F.col("usage_date").alias("report_date"), "account_id", relabelled_service().alias("service"), "amount", "loaded_at"
    )
    # Runs are one row per calendar day, however many charges, so the charges need no shuffle to meet them.
    # One shuffle brings together the copies of a charge and the charges that are summed with it.
    reported = charges.join(F.broadcast(runs), "report_date").repartition("account_id", "report_date")
    costs = distinct_charges(reported).groupBy("report_date", "account_id", "service").agg(
        exact_sum(F.when(F.col("loaded_at") <= F.col("reported_at"), F.col("amount"))).alias("reported_cost"),
        exact_sum("amount").alias("current_cost"),
    )
    return costs.where(F.col("reported_cost") != F.col("current_cost")).withColumn(
        "diff", money(F.col("current_cost") - F.col("reported_cost"))
    )


def _page_check(pages: DataFrame, name: str) -> DataFrame:
    """Per fetch, whether its pages are numbered 1..n and only the last has no continuation token."""
    once = pages.select("fetch_id", "page_no", F.col("NextPageToken").isNull().alias("ends")).distinct()
    ending = F.when(F.col("ends"), F.col("page_no"))
    complete = (F.min("page_no") == 1) & (F.max("page_no") == F.count("*")) & (F.count(ending) == 1) & (F.max(ending) == F.max("page_no"))
    return once.groupBy("fetch_id").agg(complete.alias(name))


def check_saved_fetches(cost_pages: DataFrame, usage_pages: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per saved fetch, whether its pages and days are complete, and how far its usage breakdown is off the cost it replaces."""
    days = page_days(cost_pages).groupBy("fetch_id").agg(F.count_distinct("date").alias("days"))
    other = scan_cost_pages(cost_pages).where(F.col("service") == F.lit(BREAKDOWN_SERVICE)).groupBy("fetch_id").agg(
        exact_sum("cost").alias("ec2_other_cost")
    )
    breakdown = scan_usage_pages(usage_pages).groupBy("fetch_id").agg(exact_sum("cost").alias("breakdown_cost"))
    found = _page_check(cost_pages, "cost_complete").join(_page_check(usage_pages, "usage_complete"), "fetch_id", "full_outer")
    for part in (days, other, breakdown):
        found = found.join(part, "fetch_id", "left")
    cost_complete, usage_complete = (F.coalesce(x, F.lit(False)) for x in ("cost_complete", "usage_complete"))
    count, cost = F.coalesce("days", F.lit(0)).cast("bigint"), money(F.coalesce("ec2_other_cost", F.lit(0)))
    return found.select(
        "fetch_id", cost_complete.alias("cost_complete"), usage_complete.alias("usage_complete"), count.alias("days"),
        (cost_complete & usage_complete & (count == config.lookback_days)).alias("usable"),
        cost.alias("ec2_other_cost"), "breakdown_cost", money(F.col("breakdown_cost") - cost).alias("gap"),
    )
