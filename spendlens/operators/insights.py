"""Alert rules over the kept service summary, and the insight feed built from them.

Rules are column predicates evaluated in one pass over the summary; money is
compared exactly by cross-multiplying decimals, so a change of exactly 30 % or
exactly $5 is stable. An account whose cost on T totals exactly zero raises
nothing (a negative total still passes).
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, ReportConfig
from spendlens.functions.money import usd_text
from spendlens.operators.summary import service_rank_column

# Rule names in feed order; within a service a hit of an earlier rule comes first.
RULES = ("dod_up", "dod_down", "anomaly", "appeared", "disappeared")
INSIGHT_COLUMNS = ("report_date", "account_id", "service", "rule", "value", "baseline", "magnitude")
FEED_COLUMNS = INSIGHT_COLUMNS + ("seq", "message")


def _day() -> Column:
    return F.col("day_cost")


def _prev() -> Column:
    return F.col("prev_cost")


def _sum30() -> Column:
    return F.col("sum_30d")


def _prior() -> Column:
    return F.col("prior_sum")


def _dec(value: Decimal | int) -> Column:
    return F.lit(Decimal(value))


def account_gate() -> Column:
    """True when the account's cost on T, summed over its kept services, is not exactly zero."""
    total = F.sum("day_cost").over(Window.partitionBy("report_date", "account_id"))
    return total != _dec(0)


def insight_candidates(kept: DataFrame) -> DataFrame:
    """Kept summary rows of accounts whose total cost on T is not zero."""
    return kept.withColumn("_passes_gate", account_gate()).where(F.col("_passes_gate")).drop("_passes_gate")


def dod_condition(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Day-over-day move of at least the percent and dollar thresholds, from a positive base."""
    move = F.abs(_day() - _prev())
    return (
        (_prev() > _dec(0))
        & (move * _dec(100) >= _dec(config.dod_min_pct) * _prev())
        & (move >= _dec(config.dod_min_usd))
    )


def anomaly_condition(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Cost on T at least the multiplier times the 30-day average (T included) and the dollar floor."""
    return (
        (_day() >= _dec(config.anomaly_min_usd))
        & (_sum30() > _dec(0))
        & (_day() * _dec(30) >= _dec(config.anomaly_multiplier) * _sum30())
    )


def appeared_condition(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """No spend in T-30..T-1 (below the cut-off) and at least the dollar floor on T."""
    return (_prior() < _dec(config.no_spend_below_usd)) & (_day() >= _dec(config.appeared_min_usd))


def disappeared_condition(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Not appeared, almost nothing on T, and a daily average over T-30..T-1 of at least the floor."""
    return (
        ~appeared_condition(config)
        & (_day() < _dec(config.no_spend_below_usd))
        & (_prior() >= _dec(config.disappeared_min_daily_usd) * _dec(30))
    )


def _dod_hit(config: ReportConfig) -> Column:
    move = F.abs(_day() - _prev()).cast("double")
    prev = _prev().cast("double")
    magnitude = move / prev * F.lit(100.0)
    rule = F.when(_day() > _prev(), F.lit("dod_up")).otherwise(F.lit("dod_down"))
    message = F.concat(
        F.col("service"),
        F.lit(": day over day "),
        F.when(_day() > _prev(), F.lit("up")).otherwise(F.lit("down")),
        F.lit(" "),
        F.format_number(magnitude, 0),
        F.lit("%, from "),
        usd_text(_prev()),
        F.lit(" to "),
        usd_text(_day()),
    )
    return F.when(dod_condition(config), _hit(rule, 1, prev, magnitude, message))


def _anomaly_hit(config: ReportConfig) -> Column:
    baseline = _sum30().cast("double") / F.lit(30.0)
    magnitude = _day().cast("double") * F.lit(30.0) / _sum30().cast("double")
    message = F.concat(
        F.col("service"),
        F.lit(": "),
        usd_text(_day()),
        F.lit(" is "),
        F.format_number(magnitude, 1),
        F.lit(" times its 30-day average of "),
        usd_text(baseline),
    )
    return F.when(anomaly_condition(config), _hit(F.lit("anomaly"), 2, baseline, magnitude, message))


def _presence_hit(config: ReportConfig) -> Column:
    appeared_msg = F.concat(
        F.col("service"), F.lit(": new spend of "), usd_text(_day()), F.lit(" after nothing in the previous 30 days")
    )
    baseline = _prior().cast("double") / F.lit(30.0)
    gone_msg = F.concat(
        F.col("service"), F.lit(": averaged "), usd_text(baseline), F.lit(" a day over the previous 30 days, now about $0")
    )
    null = F.lit(None).cast("double")
    return F.when(appeared_condition(config), _hit(F.lit("appeared"), 3, null, null, appeared_msg)).when(
        disappeared_condition(config), _hit(F.lit("disappeared"), 3, baseline, null, gone_msg)
    )


def _hit(rule: Column, order: int, baseline: Column, magnitude: Column, message: Column) -> Column:
    return F.struct(
        rule.alias("rule"),
        F.lit(order).alias("rule_order"),
        baseline.cast("double").alias("baseline"),
        magnitude.cast("double").alias("magnitude"),
        message.alias("message"),
    )


def rule_hits(kept: DataFrame, config: ReportConfig = DEFAULT_CONFIG, gated: bool = True) -> DataFrame:
    """Every rule hit of the kept summary rows, one row per (service, rule), with ``service_rank``.

    ``gated`` applies the zero-total account gate; without it every row is
    tested and a ``suppressed`` flag tells which hits the gate would remove.
    """
    rows = kept.withColumn("service_rank", service_rank_column()).withColumn("passes_gate", account_gate())
    if gated:
        rows = rows.where(F.col("passes_gate"))
    hits = F.array_compact(F.array(_dod_hit(config), _anomaly_hit(config), _presence_hit(config)))
    return rows.select(
        "report_date",
        "account_id",
        "service",
        "service_rank",
        F.col("day_cost").alias("value"),
        (~F.col("passes_gate")).alias("suppressed"),
        F.explode(hits).alias("hit"),
    ).select(
        "report_date",
        "account_id",
        "service",
        "service_rank",
        F.col("hit.rule").alias("rule"),
        F.col("hit.rule_order").alias("rule_order"),
        "value",
        F.col("hit.baseline").alias("baseline"),
        F.col("hit.magnitude").alias("magnitude"),
        F.col("hit.message").alias("message"),
        "suppressed",
    )


def _rule_rows(kept: DataFrame, rules: tuple[str, ...], config: ReportConfig) -> DataFrame:
    return rule_hits(kept, config).where(F.col("rule").isin(*rules)).select(*INSIGHT_COLUMNS)


def dod_moves(kept: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services whose cost moved at least 30 % and $5 from the previous day."""
    return _rule_rows(kept, ("dod_up", "dod_down"), config)


def baseline_anomalies(kept: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services costing at least twice their 30-day average and $5 on T."""
    return _rule_rows(kept, ("anomaly",), config)


def appeared_services(kept: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services with at least $1 on T after no spend in the previous 30 days."""
    return _rule_rows(kept, ("appeared",), config)


def disappeared_services(kept: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Services that averaged at least $1 a day before T and cost almost nothing on T."""
    return _rule_rows(kept, ("disappeared",), config)


def insight_feed(kept: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All hits of each account in feed order (service rank, then rule order), numbered by ``seq``."""
    hits = rule_hits(kept, config)
    order = Window.partitionBy("report_date", "account_id").orderBy("service_rank", "rule_order")
    return hits.withColumn("seq", F.row_number().over(order)).select(*FEED_COLUMNS)


def top_insights(feed: DataFrame, n: int = DEFAULT_CONFIG.insights_per_digest) -> DataFrame:
    """The first ``n`` insights of each account in feed order."""
    return feed.where(F.col("seq") <= n)


def insight_count_by_account(feed: DataFrame) -> DataFrame:
    """Number of feed rows per account and report day."""
    return feed.groupBy("report_date", "account_id").agg(F.count(F.lit(1)).cast("int").alias("insight_count"))


def accounts_with_insights(summaries: DataFrame, feed: DataFrame) -> DataFrame:
    """Account summary rows of accounts with at least one insight, plus their count."""
    return summaries.join(insight_count_by_account(feed), ["report_date", "account_id"], "inner")


def insight_counts(kept: DataFrame, report_date, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per rule: hits, accounts hit, and hits the zero-total gate suppressed; five rows always."""
    spark = kept.sparkSession
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    hits = rule_hits(kept, config, gated=False).where(F.col("report_date") == F.lit(report_date))
    counts = hits.groupBy("rule").agg(
        F.count_if(~F.col("suppressed")).alias("hits"),
        F.count_distinct(F.when(~F.col("suppressed"), F.col("account_id"))).alias("accounts"),
        F.count_if(F.col("suppressed")).alias("suppressed"),
    )
    return rules.join(counts, "rule", "left").select(
        F.lit(report_date).alias("report_date"),
        "rule",
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("suppressed", F.lit(0)).cast("bigint").alias("suppressed"),
    )


def insight_digest(ranked_accounts: DataFrame, feed: DataFrame, n: int = DEFAULT_CONFIG.insights_per_digest) -> DataFrame:
    """The chat insight block: per account with insights, its first ``n`` rules and messages."""
    firsts = (
        top_insights(feed, n)
        .groupBy("report_date", "account_id")
        .agg(F.array_sort(F.collect_list(F.struct("seq", "rule", "message"))).alias("hits"))
    )
    counts = insight_count_by_account(feed)
    return (
        ranked_accounts.select("report_date", "account_id", "account_name", "account_rank")
        .join(counts, ["report_date", "account_id"], "inner")
        .join(firsts, ["report_date", "account_id"], "inner")
        .select(
            "report_date",
            "account_id",
            "account_name",
            "account_rank",
            "insight_count",
            F.transform("hits", lambda h: h["rule"]).alias("rules"),
            F.transform("hits", lambda h: h["message"]).alias("messages"),
        )
    )


# Each alert threshold: the setting it stands for and the condition it takes part in.
THRESHOLDS = {
    "dod_pct": ("dod_min_pct", dod_condition),
    "dod_usd": ("dod_min_usd", dod_condition),
    "anomaly_ratio": ("anomaly_multiplier", anomaly_condition),
    "anomaly_usd": ("anomaly_min_usd", anomaly_condition),
    "appeared_usd": ("appeared_min_usd", appeared_condition),
    "disappeared_usd": ("disappeared_min_daily_usd", disappeared_condition),
}


def threshold_hits(kept: DataFrame, factors: tuple[str, ...], config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many insights each threshold would raise at its value times each factor, the others unchanged.

    One pass over the summary tests every setting. Accounts are counted once
    per setting over all report days.
    """
    settings, met = [], []
    for name, (field, condition) in THRESHOLDS.items():
        for factor in factors:
            value = getattr(config, field) * Decimal(factor)
            met.append(F.when(condition(replace(config, **{field: value})), F.lit(len(settings))))
            settings.append((len(settings), name, value))
    hits = insight_candidates(kept).select("account_id", F.explode(F.array_compact(F.array(*met))).alias("setting"))
    per_account = hits.groupBy("setting", "account_id").agg(F.count(F.lit(1)).alias("hits"))
    counts = per_account.groupBy("setting").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("accounts"))
    every = kept.sparkSession.createDataFrame(settings, "setting int, threshold string, value decimal(12,4)")
    zero = F.lit(0).cast("bigint")
    return every.join(counts, "setting", "left").select(
        "threshold", "value", F.coalesce("hits", zero).alias("hits"), F.coalesce("accounts", zero).alias("accounts")
    )
