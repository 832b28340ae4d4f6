"""Report outputs built from the summaries: tables, chat digest lines and chart documents.

All of them are per-account views of small, report-day-sized tables; arrays
are collected per account only over bounded sets (top-N services, a 30-point
trend), never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, TOTAL_LABEL, ReportConfig
from spendlens.functions.money import direction, fit_label, pad_left, pad_right, pct_change, signed_pct_text, usd_text
from spendlens.operators.summary import rank_services, share_of_day

# Column widths of a digest line: label, day cost, DoD, 30-day average, vs 30d.
DIGEST_WIDTHS = (26, 11, 8, 11, 8)


def cost_deltas(kept: DataFrame, summaries: DataFrame, totals: DataFrame) -> DataFrame:
    """DoD and versus-30-day changes with direction at service, account and org level."""

    def deltas(df: DataFrame, level: str, account: F.Column, service: F.Column) -> DataFrame:
        day = F.col("day_cost")
        dod = pct_change(day, F.col("prev_cost"))
        vs30 = pct_change(day.cast("double"), F.col("avg_30d"))
        return df.select(
            "report_date",
            F.lit(level).alias("level"),
            account.alias("account_id"),
            service.alias("service"),
            "day_cost",
            dod.alias("dod_pct"),
            direction(dod).alias("dod_direction"),
            vs30.alias("vs30_pct"),
            direction(vs30).alias("vs30_direction"),
        )

    none = F.lit(None).cast("string")
    return (
        deltas(kept, "service", F.col("account_id"), F.col("service"))
        .unionByName(deltas(summaries, "account", F.col("account_id"), none))
        .unionByName(deltas(totals, "org", none, none))
    )


def account_service_table(kept: DataFrame, active: DataFrame, n: int = DEFAULT_CONFIG.services_per_table) -> DataFrame:
    """Each active account's top ``n`` services with share, DoD and versus-30-day change.

    The share is taken over all of the account's services before the cut.
    """
    ranked = rank_services(share_of_day(kept)).where(F.col("service_rank") <= n)
    day = F.col("day_cost")
    return ranked.join(active.select("account_id", "account_name"), "account_id", "inner").select(
        "report_date",
        "account_id",
        "account_name",
        "service_rank",
        "service",
        "day_cost",
        "prev_cost",
        "avg_30d",
        "avg_90d",
        "share",
        pct_change(day, F.col("prev_cost")).alias("dod_pct"),
        pct_change(day.cast("double"), F.col("avg_30d")).alias("vs30_pct"),
    )


def _digest_line(label: F.Column, day: F.Column, dod: F.Column, avg30: F.Column, vs30: F.Column) -> F.Column:
    w_label, w_day, w_dod, w_avg, w_vs = DIGEST_WIDTHS
    return F.concat_ws(
        " ",
        pad_right(label, w_label),
        pad_left(usd_text(day), w_day),
        pad_left(signed_pct_text(dod), w_dod),
        pad_left(usd_text(avg30), w_avg),
        pad_left(signed_pct_text(vs30), w_vs),
    )


def account_digest(kept: DataFrame, summaries: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The chat table of each active account: its top services, then a TOTAL line over all kept services."""
    top = rank_services(kept).where(F.col("service_rank") <= config.services_per_digest)
    service_lines = top.select(
        "report_date",
        "account_id",
        F.col("service_rank").alias("line_no"),
        F.lit(False).alias("is_total"),
        "service",
        "day_cost",
        "prev_cost",
        "avg_30d",
    )
    counts = top.groupBy("report_date", "account_id").agg(F.count(F.lit(1)).alias("shown"))
    total_lines = summaries.join(counts, ["report_date", "account_id"], "left").select(
        "report_date",
        "account_id",
        (F.coalesce(F.col("shown"), F.lit(0)) + 1).cast("int").alias("line_no"),
        F.lit(True).alias("is_total"),
        F.lit(TOTAL_LABEL).alias("service"),
        "day_cost",
        "prev_cost",
        "avg_30d",
    )
    lines = service_lines.unionByName(total_lines)
    day = F.col("day_cost")
    dod = pct_change(day, F.col("prev_cost"))
    vs30 = pct_change(day.cast("double"), F.col("avg_30d"))
    label = fit_label(F.col("service"), DIGEST_WIDTHS[0])
    return lines.select(
        "report_date",
        "account_id",
        "line_no",
        "is_total",
        "service",
        label.alias("label"),
        day.cast("double").alias("day_cost"),
        dod.alias("dod_pct"),
        F.col("avg_30d"),
        vs30.alias("vs30_pct"),
        _digest_line(label, day, dod, F.col("avg_30d"), vs30).alias("line"),
    )


def account_documents(
    summaries: DataFrame, kept: DataFrame, account_trend: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One chart document per active account: its date-ordered trend and its top services."""
    trend = account_trend.groupBy("report_date", "account_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "cost"))).alias("trend")
    )
    top = (
        rank_services(kept)
        .where(F.col("service_rank") <= config.services_per_table)
        .groupBy("report_date", "account_id")
        .agg(F.array_sort(F.collect_list(F.struct("service_rank", "service", "day_cost", "avg_30d"))).alias("top"))
    )
    docs = (
        summaries.select("report_date", "account_id", "account_name")
        .join(trend, ["report_date", "account_id"], "left")
        .join(top, ["report_date", "account_id"], "left")
    )
    trend_col = F.coalesce(F.col("trend"), F.array().cast("array<struct<date:date,cost:decimal(24,10)>>"))
    top_col = F.coalesce(
        F.transform(
            "top", lambda s: F.struct(s["service"].alias("service"), s["day_cost"].alias("day_cost"), s["avg_30d"].alias("avg_30d"))
        ),
        F.array().cast("array<struct<service:string,day_cost:decimal(24,10),avg_30d:double>>"),
    )
    shaped = docs.select("report_date", "account_id", "account_name", trend_col.alias("trend"), top_col.alias("top_services"))
    document = F.to_json(F.struct("account_id", "account_name", "trend", "top_services"))
    return shaped.withColumn("document", document)

