"""Answers behind the daily report: what drove an insight, where a month will end, and which settings suit the data."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.functions.categories import relabelled_service
from spendlens.functions.money import exact_sum, money
from spendlens.operators.costs import distinct_charges, exclude_lump_services, exclude_record_types, in_days
from spendlens.operators.insights import insight_feed
from spendlens.operators.summary import MEASURE_WINDOWS, drop_idle_services, report_costs
from spendlens.operators.windows import backfill_summaries, series_measures, starts_series

# What each rule compares the report day with: first and last age in days, and the days it is divided by.
BASELINES = {"dod_up": (1, 1, 1), "dod_down": (1, 1, 1), "anomaly": (0, 29, 30), "appeared": (1, 30, 30), "disappeared": (1, 30, 30)}
WEEKS = 4  # whose weekdays a forecast repeats
RUN_TIME = dt.timedelta(hours=3, minutes=30)  # of the daily run, UTC


def explain_insights(items: DataFrame, feed: DataFrame, report_date: dt.date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each insight of ``feed`` split by usage type and record type, ranked by how much they moved in its direction.

    The parts of an insight add up to its value and baseline. Appeared services
    are compared with the 30 days before as well.
    """
    hits = feed.select("report_date", "account_id", "service", "rule")
    recent = exclude_record_types(in_days(items, report_date - dt.timedelta(days=30), report_date, "usage_date"), config)
    charges = recent.select("line_item_id", "usage_date", "account_id", relabelled_service().alias("service"), "usage_type", "record_type", "amount")
    charges = distinct_charges(charges.join(hits.select("account_id", "service").distinct(), ["account_id", "service"], "left_semi"))
    age = F.datediff(F.lit(report_date), "usage_date")
    frames = sorted({frame[:2] for frame in BASELINES.values()} | {(0, 0)})
    sums = [exact_sum(F.when(age.between(*frame), F.col("amount"))).alias(f"sum_{frame[0]}_{frame[1]}") for frame in frames]
    parts = charges.groupBy("account_id", "service", "usage_type", "record_type").agg(*sums)

    def of_rule(value) -> Column:
        return F.coalesce(*[F.when(F.col("rule") == rule, value(frame)) for rule, frame in BASELINES.items()])

    found = hits.join(parts, ["account_id", "service"]).select(
        "*", F.col("sum_0_0").alias("value"), of_rule(lambda x: F.col(f"sum_{x[0]}_{x[1]}")).alias("compared"), of_rule(lambda x: F.lit(x[2])).alias("days")
    ).where("value != 0 or compared != 0")
    insight = Window.partitionBy("report_date", "account_id", "service", "rule")
    found = found.withColumn("moved", F.col("value") * F.col("days") - F.col("compared"))
    found = found.withColumn("towards", F.when(F.sum("moved").over(insight) > 0, -F.col("moved")).otherwise(F.col("moved")))
    rank = F.row_number().over(insight.orderBy("towards", F.asc_nulls_last("usage_type"), F.asc_nulls_last("record_type")))
    baseline = F.col("compared").cast("double") / F.col("days")
    return found.select("report_date", "account_id", "service", "rule", "usage_type", "record_type", "value", baseline.alias("baseline"), rank.alias("driver_rank"))


def find_lump_services(costs: DataFrame, active: DataFrame, first: dt.date, last: dt.date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per service, in how many of its months it was billed on a single day, and the insights it raises if nothing is left out.

    ``first`` and ``last`` bound whole months; ``costs`` also holds the lookback before them.
    """
    days = in_days(costs, first, last).where("cost != 0").groupBy("service", "account_id", F.trunc("date", "month").alias("month")).count()
    months = days.groupBy("service").agg(F.count("*").alias("account_months"), F.count_if(F.col("count") == 1).alias("lump_months"))
    everything = replace(config, lump_services=())
    feed = insight_feed(backfill_summaries(costs, active, first, last, everything), everything)
    return months.join(feed.groupBy("service").agg(F.count("*").alias("insights")), "service", "left").select(
        "service", F.col("service").isin(*config.lump_services).alias("listed"), "account_months", "lump_months",
        (F.col("lump_months") / F.col("account_months")).alias("lump_share"), F.coalesce("insights", F.lit(0)).cast("long").alias("insights"),
    )


def forecast_month_end(costs: DataFrame, active: DataFrame, report_date: dt.date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each active account's cost so far, last month, and by the end of the report day's month.

    Each day to come is expected to cost what its weekday did on average over
    the last WEEKS weeks. Monthly lump services are left out.
    """
    month = report_date.replace(day=1)
    remaining = ((month + dt.timedelta(days=32)).replace(day=1) - report_date).days - 1
    before = (month - dt.timedelta(days=1)).replace(day=1)
    age = F.datediff(F.lit(report_date), "date")
    # How many of the remaining days have a past day's weekday.
    repeats = F.floor((age % 7 + remaining) / 7)
    to_date, past = F.col("date").between(F.lit(month), F.lit(report_date)), F.col("date").between(F.lit(before), F.lit(month - dt.timedelta(days=1)))
    sums = exclude_lump_services(costs, config).where(F.col("date") <= F.lit(report_date)).groupBy("account_id").agg(
        exact_sum(F.when(to_date, F.col("cost"))).alias("month_to_date"), exact_sum(F.when(past, F.col("cost"))).alias("last_month"),
        exact_sum(F.when(age < 7 * WEEKS, F.col("cost") * repeats)).alias("expected"),
    )
    filled = {name: money(F.coalesce(name, F.lit(0))) for name in ("month_to_date", "last_month", "expected")}
    rows = active.select("account_id", "account_name").join(sums, "account_id", "left").withColumns(filled)
    forecast = F.col("month_to_date").cast("double") + F.col("expected").cast("double") / WEEKS
    return rows.select(F.lit(report_date).alias("report_date"), "account_id", "account_name", "month_to_date", "last_month", forecast.alias("forecast"))


def tune_report_lag(
    items: DataFrame, active: DataFrame, first: dt.date, last: dt.date, lags: tuple[int, ...], config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per report lag in days, the cost and the insights that reports of ``first..last`` would have shown, against the final ones.

    A report sees the charges loaded by its run. The measures of the final
    reports are summed once; those at a lag lack the charges that its run was
    too early for, which are listed by report day.
    """
    # The first report day whose run at lag 0 sees a charge.
    days = F.ceil((F.unix_micros("loaded_at") / 1_000_000 - RUN_TIME.total_seconds()) / 86_400).cast("int")
    seen = F.date_add(F.lit(dt.date(1970, 1, 1)), days).alias("seen")
    charges = exclude_record_types(items, config).select("line_item_id", F.col("usage_date").alias("date"), seen, "account_id", relabelled_service().alias("service"), "amount")
    # One shuffle brings together the copies of a charge and the charges that are summed with it.
    costs = distinct_charges(charges.repartition("account_id", "date")).groupBy("date", "seen", "account_id", "service").agg(exact_sum("amount").alias("cost"))
    shown = [F.struct(F.lit(x).alias("lag_days"), exact_sum(F.when(F.date_sub("seen", x) <= F.col("date"), F.col("cost"))).alias("seen_cost")) for x in lags]
    totals = in_days(costs, first, last).agg(F.array(*shown).alias("lags"), exact_sum("cost").alias("final_cost")).select("final_cost", F.inline("lags"))

    # From here on, all rows of an account stay in one task. A series' first cost stands for each report day as well,
    # other costs only for report days that miss them at some lag.
    rows = report_costs(costs.repartition("account_id"), active, config).withColumn("is_first", starts_series())
    oldest = max(high for _, _, high in MEASURE_WINDOWS)
    missed_from, missed_to = F.greatest("date", F.lit(first)), F.least(F.date_sub("seen", min(lags) + 1), F.date_add("date", oldest), F.lit(last))
    stands_for = F.when(F.col("is_first"), F.sequence(F.lit(first), F.lit(last))).when(missed_from <= missed_to, F.sequence(missed_from, missed_to))
    itself = F.array(F.lit(None).cast("date"))
    rows = rows.select("*", F.explode(F.coalesce(F.concat(itself, stands_for), itself)).alias("report_date"))
    age, seen_at_lag = F.datediff("report_date", "date"), F.datediff("seen", "report_date")
    late = F.when(age.between(0, oldest) & (seen_at_lag > min(lags)), F.struct(age.alias("age"), seen_at_lag.alias("seen_at_lag"), "cost"))
    by_day = rows.groupBy("account_id", "service", F.coalesce("report_date", "date").alias("date")).agg(
        exact_sum(F.when(F.col("report_date").isNull(), F.col("cost"))).alias("cost"), F.collect_list(late).alias("late")
    )
    final = in_days(by_day.select("account_id", "service", "date", "late", *series_measures()), first, last)

    def unseen(lag: int, low: int, high: int) -> Column:
        costs = F.filter("late", lambda x: (x["seen_at_lag"] > lag) & x["age"].between(low, high))
        return F.aggregate(costs, F.lit(0).cast("decimal(34,10)"), lambda total, x: (total + x["cost"]).cast("decimal(34,10)"))

    versions = [F.struct(F.lit("final").alias("version"), *[name for name, _, _ in MEASURE_WINDOWS])]
    for lag in lags:
        versions.append(F.struct(F.lit(str(lag)).alias("version"), *[money(F.col(name) - unseen(lag, low, high)).alias(name) for name, low, high in MEASURE_WINDOWS]))
    # Reports of different lags are told apart by their report date.
    summary = final.select("account_id", "service", "date", F.inline(F.array(*versions))).withColumn("report_date", F.struct("date", "version"))
    feed = insight_feed(drop_idle_services(summary), config).select("report_date.*", "account_id", "service", "rule")
    versions = feed.groupBy("date", "account_id", "service", "rule").agg(F.collect_set("version").alias("versions"))
    final, counts = F.array_contains("versions", "final"), []
    for lag in lags:
        own = F.array_contains("versions", str(lag))
        counts.append(F.struct(F.lit(lag).alias("lag_days"), own.alias("own"), final.alias("final")))
    counted = versions.select(F.explode(F.array(*counts)).alias("x")).groupBy("x.lag_days").agg(
        F.count_if("x.own").alias("insights"), F.count_if(F.expr("x.own and not x.final")).alias("false_insights"),
        F.count_if(F.expr("x.final and not x.own")).alias("missed_insights"),
    )
    zero = F.lit(0)
    return totals.join(counted, "lag_days", "left").select(
        "lag_days", "seen_cost", "final_cost", *[F.coalesce(x, zero).cast("long").alias(x) for x in ("insights", "false_insights", "missed_insights")]
    )
