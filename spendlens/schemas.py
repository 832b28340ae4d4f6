"""Declared schemas of every input and output table.

Inputs are always read with these schemas (no inference), so a missing column
or a changed type fails at read time instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(24, 10)
STORED_MONEY = DecimalType(20, 6)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LINE_ITEMS = _struct(
    ("line_item_id", LongType()),
    ("usage_date", DateType()),
    ("payer_account_id", StringType()),
    ("account_id", StringType()),
    ("service", StringType()),
    ("usage_type", StringType()),
    ("record_type", StringType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("description", StringType()),
    ("loaded_at", TimestampType()),
)

ACCOUNT_ENTRY = _struct(
    ("Id", StringType()),
    ("Name", StringType()),
    ("Status", StringType()),
    ("JoinedTimestamp", TimestampType()),
)

ACCOUNT_PAGES = _struct(
    ("listing_id", LongType()),
    ("payer_account_id", StringType()),
    ("page_no", IntegerType()),
    ("fetched_at", TimestampType()),
    ("Accounts", ArrayType(ACCOUNT_ENTRY)),
    ("NextToken", StringType()),
)

METRIC_VALUE = _struct(("Amount", StringType()), ("Unit", StringType()))

RESULT_GROUP = _struct(
    ("Keys", ArrayType(StringType())),
    ("Metrics", MapType(StringType(), METRIC_VALUE)),
)

RESULT_BY_TIME = _struct(
    ("TimePeriod", _struct(("Start", StringType()), ("End", StringType()))),
    ("Groups", ArrayType(RESULT_GROUP)),
    ("Estimated", BooleanType()),
)

COST_PAGES = _struct(
    ("fetch_id", LongType()),
    ("payer_account_id", StringType()),
    ("page_no", IntegerType()),
    ("fetched_at", TimestampType()),
    ("ResultsByTime", ArrayType(RESULT_BY_TIME)),
    ("NextPageToken", StringType()),
)

USAGE_PAGES = COST_PAGES

HISTORY = _struct(
    ("account_id", StringType()),
    ("history_key", StringType()),
    ("date", DateType()),
    ("service", StringType()),
    ("cost", STORED_MONEY),
    ("ingested_at", TimestampType()),
    ("expires_at", LongType()),
)

HISTORY_SLICES = _struct(
    ("run_id", LongType()),
    ("report_date", DateType()),
    ("account_id", StringType()),
    ("service", StringType()),
    ("cost", MONEY),
    ("ingested_at", TimestampType()),
)

RUN_LOG = _struct(
    ("run_id", LongType()),
    ("report_date", DateType()),
    ("trigger", StringType()),
    ("status", StringType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("report_url", StringType()),
    ("error", StringType()),
)

DAILY_COSTS = _struct(
    ("date", DateType()),
    ("account_id", StringType()),
    ("service", StringType()),
    ("cost", MONEY),
)

INPUT_TABLES = {
    "line_items": LINE_ITEMS,
    "account_pages": ACCOUNT_PAGES,
    "cost_pages": COST_PAGES,
    "usage_pages": USAGE_PAGES,
    "cost_history": HISTORY,
    "history_slices": HISTORY_SLICES,
    "run_log": RUN_LOG,
}

TREND_POINT = _struct(("date", DateType()), ("cost", MONEY))
TOP_SERVICE = _struct(("service", StringType()), ("day_cost", MONEY), ("avg_30d", DoubleType()))

__all__ = [
    "ACCOUNT_PAGES",
    "COST_PAGES",
    "DAILY_COSTS",
    "HISTORY",
    "HISTORY_SLICES",
    "INPUT_TABLES",
    "LINE_ITEMS",
    "MONEY",
    "RUN_LOG",
    "STORED_MONEY",
    "TOP_SERVICE",
    "TREND_POINT",
    "USAGE_PAGES",
]
