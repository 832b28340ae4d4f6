"""From raw billing line items to the unique daily fact table.

The daily fact table (``date, account_id, service, cost``) is the grain every
report is computed from. Building it is the only step that touches raw line
items, so it carries the scale: filters are written so they reach the Parquet
scan, re-delivered charges are removed with one shuffle on the charge id (map-side
de-duplication keeps even a hugely repeated id to one row per task), and the sum
runs as a partial aggregation before its shuffle, so one hot account or service
never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import BREAKDOWN_SERVICE, DEFAULT_CONFIG, ReportConfig
from spendlens.functions.categories import relabelled_service, usage_category
from spendlens.functions.money import exact_sum, money
from spendlens.schemas import DAILY_COSTS

LINE_ITEM_COLUMNS = (
    "line_item_id",
    "usage_date",
    "payer_account_id",
    "account_id",
    "service",
    "usage_type",
    "record_type",
    "amount",
    "currency",
    "description",
    "loaded_at",
)


def lookback_window(items: DataFrame, report_date: dt.date, days: int = DEFAULT_CONFIG.lookback_days) -> DataFrame:
    """Line items whose usage day lies in the ``days`` days ending on the report day."""
    first = report_date - dt.timedelta(days=days - 1)
    return items.where(F.col("usage_date").between(F.lit(first), F.lit(report_date)))


def exclude_record_types(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop tax, refund and credit rows (exact match); rows without a record type stay."""
    rt = F.col("record_type")
    return items.where(rt.isNull() | ~rt.isin(*config.excluded_record_types))


def distinct_charges(items: DataFrame) -> DataFrame:
    """One row per charge: a re-delivered charge repeats its row exactly.

    Callers project the few columns they need (charge id first) before this
    step; because copies are identical, a keys-only ``distinct`` over that
    projection is the same as keeping one row per id, and it runs as a hash
    aggregation with map-side combining instead of a sort of every line item.
    """
    return items.distinct()


def _daily_sum(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(exact_sum("amount").alias("cost"))


def daily_service_costs(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG, deduplicated: bool = False) -> DataFrame:
    """Daily cost per account and service as billed, without relabelling."""
    rows = exclude_record_types(items, config).select(
        "line_item_id", F.col("usage_date").alias("date"), "account_id", "service", "amount"
    )
    if not deduplicated:
        rows = distinct_charges(rows)
    return _daily_sum(rows, ["date", "account_id", "service"])


def usage_rows(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Countable rows of the catch-all service only, with their usage type."""
    return exclude_record_types(items.where(F.col("service") == F.lit(BREAKDOWN_SERVICE)), config)


def daily_usage_costs(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG, deduplicated: bool = False) -> DataFrame:
    """Daily cost of the catch-all service per account and usage type, with its category."""
    rows = usage_rows(items, config).select(
        "line_item_id", F.col("usage_date").alias("date"), "account_id", "usage_type", "amount"
    )
    if not deduplicated:
        rows = distinct_charges(rows)
    return _daily_sum(rows, ["date", "account_id", "usage_type"]).select(
        "date", "account_id", "usage_type", usage_category("usage_type").alias("category"), "cost"
    )


def usage_category_costs(items: DataFrame, config: ReportConfig = DEFAULT_CONFIG, deduplicated: bool = False) -> DataFrame:
    """Daily cost of the catch-all service per account and display category."""
    rows = usage_rows(items, config).select(
        "line_item_id",
        F.col("usage_date").alias("date"),
        "account_id",
        usage_category("usage_type").alias("category"),
        "amount",
    )
    if not deduplicated:
        rows = distinct_charges(rows)
    return _daily_sum(rows, ["date", "account_id", "category"])


def categorize_usage(items: DataFrame) -> DataFrame:
    """Each distinct usage type of the catch-all service with its display category."""
    return (
        items.where(F.col("service") == F.lit(BREAKDOWN_SERVICE))
        .select("usage_type")
        .distinct()
        .select("usage_type", usage_category("usage_type").alias("category"))
    )


def daily_costs(
    items: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
    deduplicated: bool = False,
    group_by_payer: bool = False,
) -> DataFrame:
    """The unique daily fact table: cost per day, account and service.

    The catch-all service is split into its usage categories in place, which
    keeps every account's daily total. All accounts and services are included.
    ``group_by_payer`` keeps the paying organization as a leading key.
    """
    payer = ["payer_account_id"] if group_by_payer else []
    rows = exclude_record_types(items, config).select(
        "line_item_id",
        *payer,
        F.col("usage_date").alias("date"),
        "account_id",
        relabelled_service().alias("service"),
        "amount",
    )
    if not deduplicated:
        rows = distinct_charges(rows)
    return _daily_sum(rows, [*payer, "date", "account_id", "service"])


def exclude_lump_services(costs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily costs without the monthly lump services (exact, case-sensitive names)."""
    return costs.where(~F.col("service").isin(*config.lump_services))


def conform_costs(rows: DataFrame) -> DataFrame:
    """Rows in the fixed fact schema ``date, account_id, service, cost``; types are cast, nothing merged."""
    return rows.select(
        *[F.col(field.name).cast(field.dataType).alias(field.name) for field in DAILY_COSTS.fields]
    )


def empty_costs(spark) -> DataFrame:
    """A typed, empty daily fact table."""
    return spark.createDataFrame([], DAILY_COSTS)


def in_days(costs: DataFrame, first: dt.date, last: dt.date, column: str = "date") -> DataFrame:
    """Rows whose day lies in ``first..last``."""
    return costs.where(F.col(column).between(F.lit(first), F.lit(last)))


__all__ = [
    "LINE_ITEM_COLUMNS",
    "categorize_usage",
    "conform_costs",
    "daily_costs",
    "daily_service_costs",
    "daily_usage_costs",
    "distinct_charges",
    "empty_costs",
    "exclude_lump_services",
    "exclude_record_types",
    "in_days",
    "lookback_window",
    "money",
    "usage_category_costs",
]
