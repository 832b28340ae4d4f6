"""Usage-type categories of the catch-all ``EC2 - Other`` service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.config import BREAKDOWN_SERVICE, USAGE_CATEGORY_DEFAULT, USAGE_CATEGORY_RULES


def usage_category(usage_type: Column | str) -> Column:
    """Display category of a usage type: first matching rule wins, case-insensitive.

    A null usage type falls through to the default category.
    """
    upper = F.upper(F.col(usage_type) if isinstance(usage_type, str) else usage_type)
    expr = None
    for needle, label in USAGE_CATEGORY_RULES:
        cond = F.coalesce(upper.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(USAGE_CATEGORY_DEFAULT))


def relabelled_service(service: Column | str = "service", usage_type: Column | str = "usage_type") -> Column:
    """Service name with the catch-all service replaced by its usage category."""
    svc = F.col(service) if isinstance(service, str) else service
    return F.when(svc == F.lit(BREAKDOWN_SERVICE), usage_category(usage_type)).otherwise(svc)
