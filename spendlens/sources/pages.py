"""Saved billing API pages: account listings and daily cost or usage pages.

Pages arrive as nested rows (one row per page). They are flattened with
``explode`` on the executors; nothing is collected. A page saved twice (equal
fetch or listing id and page number) is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import ACTIVE_STATUS, COST_METRIC
from spendlens.schemas import MONEY


def account_entries(pages: DataFrame) -> DataFrame:
    """One row per account entry of every listing page, with its position on the page."""
    return pages.select(
        "listing_id",
        "payer_account_id",
        "page_no",
        "fetched_at",
        F.posexplode("Accounts").alias("position", "entry"),
    ).select(
        "listing_id",
        "payer_account_id",
        "page_no",
        "fetched_at",
        "position",
        F.col("entry.Id").alias("account_id"),
        F.col("entry.Name").alias("account_name"),
        F.col("entry.Status").alias("status"),
    ).where(F.col("account_id").isNotNull())


def account_status(pages: DataFrame) -> DataFrame:
    """Each listed account's current entry: its last occurrence by fetch time, page and position.

    One aggregation over entries keyed by account id; repeated pages give equal
    entries, so they cannot change the result.
    """
    latest = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("page_no"),
            F.col("position"),
            F.col("account_name"),
            F.col("status"),
            F.col("payer_account_id"),
        )
    )
    return (
        account_entries(pages)
        .groupBy("account_id")
        .agg(latest.alias("current"))
        .select(
            "account_id",
            F.col("current.account_name").alias("account_name"),
            F.col("current.status").alias("status"),
            F.col("current.payer_account_id").alias("payer_account_id"),
        )
    )


def active_accounts(pages: DataFrame) -> DataFrame:
    """Accounts whose current listing status is exactly ACTIVE, with their current name."""
    return account_status(pages).where(F.col("status") == F.lit(ACTIVE_STATUS)).select(
        "account_id", "account_name", "payer_account_id"
    )


def page_days(pages: DataFrame) -> DataFrame:
    """Every day each fetch lists, whether or not it has groups: ``fetch_id, payer_account_id, fetched_at, date``."""
    return pages.select(
        "fetch_id", "payer_account_id", "fetched_at", F.explode("ResultsByTime").alias("day")
    ).select(
        "fetch_id",
        "payer_account_id",
        "fetched_at",
        F.to_date(F.col("day.TimePeriod.Start")).alias("date"),
    )


def _flatten_groups(pages: DataFrame, second_key: str) -> DataFrame:
    """One row per group occurrence, a fetch saved twice counted once.

    Each group keeps its position (page, day index, group index) through the
    flattening; a repeated save yields identical rows, which a hash ``distinct``
    over the flat rows removes without sorting whole page rows. Two equal
    groups inside one page differ in position and both stay.
    """
    days = pages.select(
        "fetch_id", "payer_account_id", "page_no", "fetched_at", F.posexplode("ResultsByTime").alias("day_pos", "day")
    )
    groups = days.select(
        "fetch_id",
        "payer_account_id",
        "page_no",
        "fetched_at",
        "day_pos",
        F.col("day.TimePeriod.Start").alias("start"),
        F.posexplode("day.Groups").alias("group_pos", "grp"),
    )
    amount = F.col("grp.Metrics").getItem(COST_METRIC).getField("Amount")
    flat = groups.select(
        "fetch_id",
        "payer_account_id",
        "page_no",
        "fetched_at",
        "day_pos",
        "group_pos",
        "start",
        F.col("grp.Keys").getItem(0).alias("account_id"),
        F.col("grp.Keys").getItem(1).alias(second_key),
        amount.alias("amount"),
    ).distinct()
    return flat.select(
        "fetch_id",
        "payer_account_id",
        "fetched_at",
        F.to_date("start").alias("date"),
        "account_id",
        second_key,
        F.col("amount").try_cast(MONEY).alias("cost"),
    )


def scan_cost_pages(pages: DataFrame) -> DataFrame:
    """Cost pages as rows ``fetch_id, payer_account_id, fetched_at, date, account_id, service, cost``.

    Amounts are text (plain or E-notation) parsed as exact decimals; a group
    without the cost metric has a null cost. Nothing is summed.
    """
    return _flatten_groups(pages, "service")


def scan_usage_pages(pages: DataFrame) -> DataFrame:
    """Usage-type pages of the catch-all service, flattened like ``scan_cost_pages``."""
    return _flatten_groups(pages, "usage_type")
