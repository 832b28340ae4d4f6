"""Report parameters and the fixed values the cost rules depend on.

Every job takes its report day and clock as arguments; the remaining knobs live
in one frozen ``ReportConfig`` so a team can change a threshold without touching
operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Line-item record types that never count toward cost (compared exactly).
EXCLUDED_RECORD_TYPES = ("Tax", "Refund", "Credit")

# Support plans bill one lump on the first day of a month; they would distort
# day-over-day views, so summaries and trends leave them out (exact names).
LUMP_SERVICES = (
    "AWS Support (Developer)",
    "AWS Support (Business)",
    "AWS Support (Enterprise)",
)

# The catch-all service that is split by usage type, and its three display
# categories. Rules are tried in order on the upper-cased usage type; the first
# substring found wins, anything else (null included) is the last category.
BREAKDOWN_SERVICE = "EC2 - Other"
USAGE_CATEGORY_RULES = (
    ("EBS:", "EC2 - Other (EBS Volumes)"),
    ("DATATRANSFER", "EC2 - Other (Data Transfers)"),
)
USAGE_CATEGORY_DEFAULT = "EC2 - Other (Misc)"

# Metric key of the saved cost pages.
COST_METRIC = "AmortizedCost"

# Account listing status that makes an account part of the report.
ACTIVE_STATUS = "ACTIVE"

# Label and marker of the total line in tables and digests.
TOTAL_LABEL = "TOTAL"

# History store: items expire this many days after they were written.
HISTORY_RETENTION_DAYS = 400

# Hour and minute (UTC) at which the scheduled daily run starts, two days after
# the report day it covers.
SCHEDULED_RUN_UTC = (3, 30)


@dataclass(frozen=True)
class ReportConfig:
    """Thresholds and sizes of the daily report.

    Money thresholds are exact decimals; rules compare them without floating
    point so that boundary cases (exactly 30 %, exactly $5) are stable.
    """

    report_lag_days: int = 2
    lookback_days: int = 95
    trend_days: int = 30
    services_per_table: int = 15
    services_per_digest: int = 5
    insights_per_digest: int = 6
    dod_min_pct: Decimal = Decimal("30")
    dod_min_usd: Decimal = Decimal("5")
    anomaly_multiplier: Decimal = Decimal("2")
    anomaly_min_usd: Decimal = Decimal("5")
    appeared_min_usd: Decimal = Decimal("1")
    disappeared_min_daily_usd: Decimal = Decimal("1")
    no_spend_below_usd: Decimal = Decimal("0.01")
    excluded_record_types: tuple[str, ...] = EXCLUDED_RECORD_TYPES
    lump_services: tuple[str, ...] = field(default=LUMP_SERVICES)
    history_retention_days: int = HISTORY_RETENTION_DAYS


DEFAULT_CONFIG = ReportConfig()


def resolve_report_date(value: dt.date | str | None, config: ReportConfig = DEFAULT_CONFIG) -> dt.date:
    """The report day T: the given day, or UTC today minus the report lag."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=config.report_lag_days)
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def scheduled_run_time(report_date: dt.date, config: ReportConfig = DEFAULT_CONFIG) -> dt.datetime:
    """When the daily schedule runs the report for ``report_date`` (UTC)."""
    hour, minute = SCHEDULED_RUN_UTC
    day = report_date + dt.timedelta(days=config.report_lag_days)
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=dt.timezone.utc)


def resolve_now(value: dt.datetime | str | None, report_date: dt.date | None = None) -> dt.datetime:
    """The write clock of a run.

    An explicit value wins. With a report day and no clock, the run is taken to
    happen at its scheduled time, which keeps re-runs and backfills repeatable.
    Otherwise it is the current UTC time.
    """
    if value is None:
        if report_date is not None:
            return scheduled_run_time(report_date)
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
