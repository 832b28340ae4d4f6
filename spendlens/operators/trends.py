"""Daily trend series for the charts and long-range history views.

Trends are not gap-filled: a day without rows is absent, not zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.functions.money import exact_sum
from spendlens.operators.costs import exclude_lump_services, in_days
from spendlens.operators.history import live_history


def _spread_to_report_days(daily: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Each daily point repeated for every report day in ``first..last`` whose trend window holds it."""
    start = F.greatest(F.col("date"), F.lit(first))
    end = F.least(F.date_add(F.col("date"), days - 1), F.lit(last))
    return daily.withColumn("report_date", F.explode(F.sequence(start, end)))


def org_daily_trend(
    costs: DataFrame, first: dt.date, config: ReportConfig = DEFAULT_CONFIG, last: dt.date | None = None
) -> DataFrame:
    """Organization cost per day over the trend window ending on each report day, lump services out.

    Takes the daily costs of all accounts (listed or not). The per-day sum is
    pre-aggregated on every task before its small shuffle; for a range of
    report days each daily total is then spread to the report days whose
    window holds it.
    """
    last = last or first
    window_first = first - dt.timedelta(days=config.trend_days - 1)
    rows = in_days(exclude_lump_services(costs, config), window_first, last)
    daily = rows.groupBy("date").agg(exact_sum("cost").alias("cost"))
    return _spread_to_report_days(daily, first, last, config.trend_days).select("report_date", "date", "cost")


def account_daily_trend(
    report_costs: DataFrame, first: dt.date, config: ReportConfig = DEFAULT_CONFIG, last: dt.date | None = None
) -> DataFrame:
    """Each active account's cost per day over the trend window ending on each report day.

    Takes the report's daily costs (active accounts, lump services out).
    """
    last = last or first
    window_first = first - dt.timedelta(days=config.trend_days - 1)
    rows = in_days(report_costs, window_first, last)
    daily = rows.groupBy("account_id", "date").agg(exact_sum("cost").alias("cost"))
    return _spread_to_report_days(daily, first, last, config.trend_days).select(
        "report_date", "account_id", "date", "cost"
    )


def history_account_trend(history: DataFrame, now: dt.datetime) -> DataFrame:
    """Daily cost per account from the history store, over everything not yet expired."""
    return (
        live_history(history, now)
        .groupBy("account_id", "date")
        .agg(F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("services"))
    )
