"""Per-service and per-account measures of a report day.

A report day T compares five windows of the daily fact table: the day itself,
the day before, the 30 and 90 days ending on T, and the 30 days before T.
All five come out of one conditional aggregation grouped by account and
service, so the fact table is scanned and shuffled once; missing days simply
add nothing, and averages divide by the fixed window length.

Every derived table carries ``report_date`` and every per-account window or
grouping includes it, so the same operators run unchanged on many report days.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, TOTAL_LABEL, ReportConfig
from spendlens.functions.money import exact_sum, money, pct_change, per_day
from spendlens.operators.costs import exclude_lump_services, in_days

SUMMARY_COLUMNS = (
    "report_date",
    "account_id",
    "service",
    "day_cost",
    "prev_cost",
    "sum_30d",
    "sum_90d",
    "avg_30d",
    "avg_90d",
    "prior_sum",
)

# (measure, first age, last age) where age = T - date in days.
MEASURE_WINDOWS = (
    ("day_cost", 0, 0),
    ("prev_cost", 1, 1),
    ("sum_30d", 0, 29),
    ("sum_90d", 0, 89),
    ("prior_sum", 1, 30),
)


def report_costs(costs: DataFrame, active: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily costs the account report sees: active accounts only, lump services out.

    The account list is a dimension (one row per account); the semi-join lets the
    planner broadcast it when its measured size is under the broadcast limit and
    fall back to a shuffle join otherwise.
    """
    return exclude_lump_services(costs, config).join(
        active.select("account_id"), "account_id", "left_semi"
    )


def _windowed(costs: DataFrame, report_date: dt.date, first_age: int, last_age: int, name: str) -> DataFrame:
    first = report_date - dt.timedelta(days=last_age)
    last = report_date - dt.timedelta(days=first_age)
    return (
        in_days(costs, first, last)
        .groupBy("account_id", "service")
        .agg(exact_sum("cost").alias(name))
        .select(F.lit(report_date).alias("report_date"), "account_id", "service", name)
    )


def report_day_cost(costs: DataFrame, report_date: dt.date) -> DataFrame:
    """Cost on T per account and service, for series with a row on T."""
    return _windowed(costs, report_date, 0, 0, "day_cost")


def previous_day_cost(costs: DataFrame, report_date: dt.date) -> DataFrame:
    """Cost on the calendar day before T, for series with a row on that day."""
    return _windowed(costs, report_date, 1, 1, "prev_cost")


def trailing_avg_30d(costs: DataFrame, report_date: dt.date) -> DataFrame:
    """Sum over T-29..T divided by 30 (fixed divisor), for series with a row in that window."""
    return _windowed(costs, report_date, 0, 29, "sum_30d").select(
        "report_date", "account_id", "service", per_day(F.col("sum_30d"), 30).alias("avg_30d")
    )


def trailing_avg_90d(costs: DataFrame, report_date: dt.date) -> DataFrame:
    """Sum over T-89..T divided by 90 (fixed divisor), for series with a row in that window."""
    return _windowed(costs, report_date, 0, 89, "sum_90d").select(
        "report_date", "account_id", "service", per_day(F.col("sum_90d"), 90).alias("avg_90d")
    )


def prior_30d_sum(costs: DataFrame, report_date: dt.date) -> DataFrame:
    """Sum over the 30 days before T (T-30..T-1), for series with a row in that window."""
    return _windowed(costs, report_date, 1, 30, "prior_sum")


def service_summary(costs: DataFrame, report_date: dt.date) -> DataFrame:
    """The five measures of T per account and service in one row (zeros where no row).

    One pass: rows of T-89..T are grouped by (account, service) and each measure
    is a conditional sum on the row's age. Partial aggregation runs before the
    shuffle.
    """
    first = report_date - dt.timedelta(days=89)
    age = F.datediff(F.lit(report_date), F.col("date"))
    sums = [
        exact_sum(F.when(age.between(lo, hi), F.col("cost"))).alias(name) for name, lo, hi in MEASURE_WINDOWS
    ]
    grouped = in_days(costs, first, report_date).groupBy("account_id", "service").agg(*sums)
    return grouped.select(
        F.lit(report_date).alias("report_date"),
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


def drop_idle_services(summary: DataFrame) -> DataFrame:
    """Keep services with any non-zero day, previous-day, 30-day or 90-day cost (exact)."""
    zero = F.lit(Decimal(0))
    return summary.where(
        (F.col("day_cost") != zero)
        | (F.col("prev_cost") != zero)
        | (F.col("sum_30d") != zero)
        | (F.col("sum_90d") != zero)
    )


def _account_window() -> Window:
    return Window.partitionBy("report_date", "account_id")


def service_rank_column() -> F.Column:
    """Rank of a service within its account: cost on T descending, then name (code points)."""
    order = Window.partitionBy("report_date", "account_id").orderBy(F.col("day_cost").desc(), F.col("service").asc())
    return F.row_number().over(order)


def rank_services(summary: DataFrame) -> DataFrame:
    """Add ``service_rank`` (1 = largest cost on T; ties by service name)."""
    return summary.withColumn("service_rank", service_rank_column())


def share_of_day(summary: DataFrame) -> DataFrame:
    """Add ``share``: percent of the account's cost on T, null unless that total is positive."""
    total = F.sum("day_cost").over(_account_window())
    share = F.when(total > 0, F.col("day_cost").cast("double") / total.cast("double") * F.lit(100.0))
    return summary.withColumn("share", share)


def top_services(summary: DataFrame, n: int = DEFAULT_CONFIG.services_per_table) -> DataFrame:
    """The first ``n`` services of each account by ``service_rank``.

    The filter on a row number lets the planner cut each account's window early.
    """
    return rank_services(summary).where(F.col("service_rank") <= n)


def account_totals(kept: DataFrame) -> DataFrame:
    """Per account with kept services: the four displayed totals and the service count."""
    return kept.groupBy("report_date", "account_id").agg(
        exact_sum("day_cost").alias("day_cost"),
        exact_sum("prev_cost").alias("prev_cost"),
        exact_sum("sum_30d").alias("sum_30d"),
        exact_sum("sum_90d").alias("sum_90d"),
        F.count(F.lit(1)).cast("int").alias("service_count"),
    ).select(
        "report_date",
        "account_id",
        "day_cost",
        "prev_cost",
        "sum_30d",
        "sum_90d",
        per_day(F.col("sum_30d"), 30).alias("avg_30d"),
        per_day(F.col("sum_90d"), 90).alias("avg_90d"),
        "service_count",
    )


def report_days(spark, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """One row per report day ``first..last`` (``report_date``), generated on the executors."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last or first))).alias("report_date")
    )


def account_summary(kept: DataFrame, active: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """One named row per active account and report day with its totals; zeros when it has no kept cost.

    Each account row is expanded to the report days with a generator (no join
    of accounts against days), then matched with its totals.
    """
    totals = account_totals(kept)
    zero = money(F.lit(0))
    accounts = active.select(
        "account_id", "account_name", F.explode(F.sequence(F.lit(first), F.lit(last or first))).alias("report_date")
    )
    joined = accounts.join(totals, ["report_date", "account_id"], "left")
    return joined.select(
        "report_date",
        "account_id",
        "account_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("day_cost", "prev_cost", "sum_30d", "sum_90d")],
        F.coalesce(F.col("avg_30d"), F.lit(0.0)).alias("avg_30d"),
        F.coalesce(F.col("avg_90d"), F.lit(0.0)).alias("avg_90d"),
        F.coalesce(F.col("service_count"), F.lit(0)).alias("service_count"),
    )


def with_account_rank(accounts: DataFrame) -> DataFrame:
    """Accounts with ``account_rank`` on their report day: cost on T descending, then account id.

    Costs are cut into narrow ranges by their logarithm, and accounts without
    cost by the start of their id. An account's rank is its place in its range
    after all accounts of higher ranges, so no task sorts a whole day. Only the
    ranges' counts are summed per day. ``accounts`` is read twice.
    """
    cost = F.col("day_cost").cast("double")
    steps = F.floor(8 * F.log2(F.abs(cost))).cast("int")
    above = F.when(cost > 0, F.lit(1000) - steps).when(cost < 0, F.lit(3000) + steps).otherwise(F.lit(2000))
    keys = ["report_date", "_range", "_start"]
    ranged = accounts.withColumn("_range", above).withColumn("_start", F.when(cost == 0, F.substring("account_id", 1, 4)).otherwise(""))
    earlier = Window.partitionBy("report_date").orderBy("_range", "_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_count"))
    counts = counts.select(*keys, F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy(*keys).orderBy(F.col("day_cost").desc(), F.col("account_id").asc())
    ranked = ranged.join(counts, keys).withColumn("account_rank", (F.col("_before") + F.row_number().over(order)).cast("int"))
    return ranked.drop("_range", "_start", "_before")


def rank_accounts(summaries: DataFrame) -> DataFrame:
    """Active accounts with ``account_rank`` by cost on T."""
    columns = ["report_date", "account_id", "account_name", "day_cost", "prev_cost", "avg_30d", "avg_90d"]
    return with_account_rank(summaries.select(*columns)).select(*columns, "account_rank")


def org_totals(summaries: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Organization totals over all active accounts; exactly one row per report day ``first..last``.

    Days without any active account still get their row, with zeros.
    """
    agg = summaries.groupBy("report_date").agg(
        F.sum("day_cost").alias("day_cost"),
        F.sum("prev_cost").alias("prev_cost"),
        F.sum("sum_30d").alias("sum_30d"),
        F.sum("sum_90d").alias("sum_90d"),
        F.count(F.lit(1)).alias("account_count"),
    )
    days = report_days(summaries.sparkSession, first, last)
    joined = days.join(agg, "report_date", "left")
    zero = F.lit(0)
    return joined.select(
        "report_date",
        *[money(F.coalesce(F.col(c), zero)).alias(c) for c in ("day_cost", "prev_cost", "sum_30d", "sum_90d")],
        per_day(F.coalesce(F.col("sum_30d"), zero), 30).alias("avg_30d"),
        per_day(F.coalesce(F.col("sum_90d"), zero), 90).alias("avg_90d"),
        F.coalesce(F.col("account_count"), zero).cast("bigint").alias("account_count"),
    )


def account_rollup(summaries: DataFrame, first: dt.date, last: dt.date | None = None) -> DataFrame:
    """Summary table rows: each active account, then one TOTAL row per report day, each with its DoD change."""
    accounts = summaries.select(
        "report_date",
        F.lit(False).alias("is_total"),
        "account_id",
        "account_name",
        "day_cost",
        "prev_cost",
        "avg_30d",
        "avg_90d",
    )
    total = org_totals(summaries, first, last).select(
        "report_date",
        F.lit(True).alias("is_total"),
        F.lit(None).cast("string").alias("account_id"),
        F.lit(TOTAL_LABEL).alias("account_name"),
        "day_cost",
        "prev_cost",
        "avg_30d",
        "avg_90d",
    )
    rows = accounts.unionByName(total)
    return rows.withColumn("dod_pct", pct_change(F.col("day_cost"), F.col("prev_cost")))


def org_headline(totals: DataFrame) -> DataFrame:
    """Report header from the org totals: day total, DoD change, 30- and 90-day averages."""
    day, prev, avg30 = F.col("day_cost"), F.col("prev_cost"), F.col("avg_30d")
    return totals.select(
        "report_date",
        "day_cost",
        "prev_cost",
        "avg_30d",
        "avg_90d",
        pct_change(day, prev).alias("dod_pct"),
        pct_change(day.cast("double"), avg30).alias("vs30_pct"),
        F.when(prev != 0, F.when(day > prev, F.lit("up")).otherwise(F.lit("down"))).alias("direction"),
    )
