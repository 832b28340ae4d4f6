"""The history store: one item per (account, day#service), kept for a retention period.

Items are rows ``account_id, history_key, date, service, cost, ingested_at,
expires_at``. A run writes the slice of its report day; equal keys are
replaced and every other item survives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_CONFIG, ReportConfig, scheduled_run_time
from spendlens.schemas import HISTORY, STORED_MONEY

HISTORY_COLUMNS = tuple(field.name for field in HISTORY.fields)
HISTORY_KEY = ("account_id", "history_key")
SECONDS_PER_DAY = 86_400


def epoch_seconds(moment: dt.datetime) -> int:
    """Whole epoch seconds of a moment (UTC)."""
    return int(moment.timestamp() // 1)


def history_key(date: Column, service: Column) -> Column:
    """Store sort key ``YYYY-MM-DD#service``."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("#"), service)


def stored_cost(cost: Column) -> Column:
    """Cost at six places, rounded half to even (0.0078125 -> 0.007812)."""
    return F.bround(cost, 6).cast(STORED_MONEY)


def history_rows(
    costs: DataFrame,
    report_date: dt.date,
    now: dt.datetime | None,
    config: ReportConfig = DEFAULT_CONFIG,
    last: dt.date | None = None,
) -> DataFrame:
    """The history slice of T (or of every day ``T..last``): all daily cost rows of the day, lump services in.

    Without ``now``, each day's rows carry the time of that day's scheduled run.
    """
    if now is None:
        lag = epoch_seconds(scheduled_run_time(dt.date(1970, 1, 1), config))
        written = F.unix_date("date") * F.lit(SECONDS_PER_DAY).cast("bigint") + F.lit(lag)
    else:
        written = F.lit(epoch_seconds(now)).cast("bigint")
    return costs.where(F.col("date").between(F.lit(report_date), F.lit(last or report_date))).select(
        "account_id",
        history_key(F.col("date"), F.col("service")).alias("history_key"),
        "date",
        "service",
        stored_cost(F.col("cost")).alias("cost"),
        (F.timestamp_seconds(written) if now is None else F.lit(now).cast("timestamp")).alias("ingested_at"),
        (written + F.lit(config.history_retention_days * SECONDS_PER_DAY)).alias("expires_at"),
    )


def merge_history(store: DataFrame, new: DataFrame) -> DataFrame:
    """The store after writing ``new``: items with a key in ``new`` are replaced, all others kept."""
    kept = store.join(new.select(*HISTORY_KEY), list(HISTORY_KEY), "left_anti")
    return kept.unionByName(new.select(*HISTORY_COLUMNS), allowMissingColumns=True)


def live_history(history: DataFrame, now: dt.datetime) -> DataFrame:
    """Items not expired at ``now`` (no expiry, or expiry after now's epoch second)."""
    cutoff = epoch_seconds(now)
    return history.where(F.col("expires_at").isNull() | (F.col("expires_at") > F.lit(cutoff)))


def expired_items(history: DataFrame, now: dt.datetime) -> DataFrame:
    """Items whose expiry is at or before ``now``'s epoch second."""
    return history.where(F.col("expires_at") <= F.lit(epoch_seconds(now)))


def expire_history(history: DataFrame, now: dt.datetime) -> DataFrame:
    """The store without items whose expiry has passed, whatever their date."""
    return live_history(history, now).select(*HISTORY_COLUMNS)
