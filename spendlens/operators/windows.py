"""Service summaries for a range of report days in one plan.

Instead of re-running the one-day aggregation per day, each (account,
service) series gets one zero-cost marker row per report day, and the five
measures are differences of running sums over the series ordered by day: the
30 days ending on T cost what the series cost up to T, less what it cost up to
T-30. Each running sum takes one addition per row, however long the window.
Missing days add nothing because frames are ranges of calendar days, not row
counts. The costs are read once, their only shuffle is that of the series, and a
series holds at most one row per day of the span plus one marker per report day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.functions.money import money, per_day
from spendlens.operators.costs import in_days
from spendlens.operators.summary import MEASURE_WINDOWS, drop_idle_services, report_costs


def starts_series() -> Column:
    """True for one row of each account's service, the earliest."""
    return F.row_number().over(Window.partitionBy("account_id", "service").orderBy("date")) == 1


def series_measures() -> list[Column]:
    """The five measures of a report day at each row of a daily-cost series."""
    series = Window.partitionBy("account_id", "service").orderBy(F.unix_date("date"))

    def up_to(age: int) -> Column:
        return F.coalesce(F.sum("cost").over(series.rangeBetween(Window.unboundedPreceding, -age)), F.lit(0))

    return [money(up_to(low) - up_to(high + 1)).alias(name) for name, low, high in MEASURE_WINDOWS]


def backfill_summaries(
    costs: DataFrame, active: DataFrame, first: dt.date, last: dt.date, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The kept service summary of every report day ``first..last``, equal to one-day runs per day."""
    rows = in_days(report_costs(costs, active, config), first - dt.timedelta(days=89), last)
    # A series' first row brings the markers.
    itself = F.array(F.lit(None).cast("date"))
    marked = F.when(F.col("is_first"), F.concat(itself, F.sequence(F.lit(first), F.lit(last)))).otherwise(itself)
    marked = rows.withColumn("is_first", starts_series()).select("account_id", "service", "date", "cost", F.explode(marked).alias("report_date"))
    marker = F.col("report_date").isNotNull()
    spread = marked.select(
        "account_id", "service", F.coalesce("report_date", "date").alias("date"), F.when(~marker, F.col("cost")).alias("cost"), marker.alias("marker")
    )
    summed = spread.select("account_id", "service", "date", "marker", *series_measures())
    summary = summed.where(F.col("marker")).select(
        F.col("date").alias("report_date"),
        "account_id",
        "service",
        "day_cost",
        "prev_cost",
        "sum_30d",
        "sum_90d",
        per_day(F.col("sum_30d"), 30).alias("avg_30d"),
        per_day(F.col("sum_90d"), 90).alias("avg_90d"),
        "prior_sum",
    )
    return drop_idle_services(summary)
