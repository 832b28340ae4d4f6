"""Daily costs rebuilt from saved cost and usage pages.

Each fetch covers 95 days for one organization; consecutive fetches overlap
and later fetches restate recent days. Rows are flattened per fetch, the
catch-all service is spliced with the fetch's usage breakdown, and for every
organization and day only the newest fetch that covers the day is used.

Fetch-level lookups (which fetches have a breakdown, which fetch is newest
for a day) are small tables of one row per fetch or per organization-day;
the planner broadcasts them when their measured size allows and shuffles
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import BREAKDOWN_SERVICE
from spendlens.functions.categories import usage_category
from spendlens.functions.money import exact_sum
from spendlens.sources.pages import page_days, scan_cost_pages, scan_usage_pages


def fetch_times(cost_pages: DataFrame) -> DataFrame:
    """A fetch's time: the earliest ``fetched_at`` of its pages."""
    return cost_pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("fetch_time"))


def _spliced_rows(cost_rows: DataFrame, usage_rows: DataFrame) -> DataFrame:
    """Cost rows with the catch-all service replaced, per fetch, by its categorized breakdown."""
    with_breakdown = usage_rows.select("fetch_id").distinct().withColumn("has_breakdown", F.lit(True))
    flagged = cost_rows.join(with_breakdown, "fetch_id", "left")
    kept = flagged.where(
        ~F.col("service").eqNullSafe(F.lit(BREAKDOWN_SERVICE)) | F.col("has_breakdown").isNull()
    ).select("fetch_id", "payer_account_id", "date", "account_id", "service", "cost")
    added = usage_rows.select(
        "fetch_id",
        "payer_account_id",
        "date",
        "account_id",
        usage_category("usage_type").alias("service"),
        "cost",
    )
    return kept.unionByName(added)


def splice_breakdown(cost_pages: DataFrame, usage_pages: DataFrame) -> DataFrame:
    """Per fetch: the catch-all service replaced by its usage categories when the fetch has any, summed per key."""
    rows = _spliced_rows(scan_cost_pages(cost_pages), scan_usage_pages(usage_pages))
    return rows.groupBy("fetch_id", "date", "account_id", "service").agg(exact_sum("cost").alias("cost"))


def newest_covering_fetch(cost_pages: DataFrame) -> DataFrame:
    """For each organization and day, the newest fetch listing that day (ties: larger fetch id)."""
    days = page_days(cost_pages).select("fetch_id", "payer_account_id", "date").distinct()
    timed = days.join(fetch_times(cost_pages), "fetch_id")
    newest = F.max(F.struct("fetch_time", "fetch_id")).alias("newest")
    return timed.groupBy("payer_account_id", "date").agg(newest).select(
        "payer_account_id", "date", F.col("newest.fetch_id").alias("fetch_id")
    )


def daily_costs_from_pages(cost_pages: DataFrame, usage_pages: DataFrame) -> DataFrame:
    """The daily fact table from saved pages, each organization-day from its newest covering fetch.

    The choice of fetch is applied before the sum, so older restated rows are
    dropped early.
    """
    chosen = newest_covering_fetch(cost_pages)
    rows = _spliced_rows(scan_cost_pages(cost_pages), scan_usage_pages(usage_pages))
    current = rows.join(chosen, ["payer_account_id", "date", "fetch_id"], "left_semi")
    return current.groupBy("date", "account_id", "service", "payer_account_id", "fetch_id").agg(
        exact_sum("cost").alias("cost")
    ).select("date", "account_id", "service", "cost", "payer_account_id", "fetch_id")


def page_restatements(cost_pages: DataFrame) -> DataFrame:
    """Daily costs that a later fetch restated: first and last value seen, and how many fetches saw the key.

    Flattened rows are summed per fetch and key first, then one aggregation per
    key picks the earliest and latest fetch by ``max``/``min`` of a
    (time, id, cost) struct, with no sort of the whole key's history.
    """
    rows = scan_cost_pages(cost_pages).join(fetch_times(cost_pages), "fetch_id")
    per_fetch = rows.groupBy("payer_account_id", "date", "account_id", "service", "fetch_id", "fetch_time").agg(
        exact_sum("cost").alias("cost")
    )
    seen = F.struct("fetch_time", "fetch_id", "cost")
    by_key = per_fetch.groupBy("payer_account_id", "date", "account_id", "service").agg(
        F.min(seen).alias("first"),
        F.max(seen).alias("last"),
        F.count(F.lit(1)).alias("fetches"),
    )
    return by_key.where((F.col("fetches") >= 2) & (F.col("first.cost") != F.col("last.cost"))).select(
        "payer_account_id",
        "date",
        "account_id",
        "service",
        F.col("first.cost").alias("first_cost"),
        F.col("last.cost").alias("last_cost"),
        "fetches",
    )
