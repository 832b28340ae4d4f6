"""Small typed inputs built inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from spendlens.schemas import DAILY_COSTS, LINE_ITEMS

T = dt.date(2026, 4, 1)


def d(x) -> Decimal:
    return Decimal(str(x))


def spec_rows(spec: str) -> list[tuple[int, Decimal]]:
    """Ages and amounts from a spec like ``0:26 1-89:20`` ($26 on T, $20 on each of T-89..T-1)."""
    out = []
    for part in spec.split():
        ages, amount = part.split(":")
        lo, _, hi = ages.partition("-")
        for age in range(int(lo), int(hi or lo) + 1):
            out.append((age, d(amount)))
    return out


def costs_frame(spark, rows):
    """Daily cost rows ``(date, account_id, service, cost)``."""
    return spark.createDataFrame([(r[0], r[1], r[2], d(r[3])) for r in rows], DAILY_COSTS)


def accounts_frame(spark, rows):
    return spark.createDataFrame(rows, "account_id string, account_name string")


def line_item(line_item_id, usage_date, account_id, service, amount, usage_type=None, record_type="Usage",
              payer="000000000001", currency="USD", loaded_at=None):
    loaded = loaded_at or dt.datetime.combine(usage_date + dt.timedelta(days=1), dt.time(4), tzinfo=dt.timezone.utc)
    return (line_item_id, usage_date, payer, account_id, service, usage_type, record_type,
            None if amount is None else d(amount), currency, None, loaded)


def line_items_frame(spark, rows):
    return spark.createDataFrame(rows, LINE_ITEMS)
