"""Money arithmetic and text formats shared by the report outputs.

Sums stay exact ``decimal(24,10)``; ratios and averages are doubles computed from
the exact sums, so the same inputs always give the same figures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.schemas import MONEY

# Shown instead of a percent that is undefined (zero divisor).
UNDEFINED_TEXT = "—"
# Appended to a label that was shortened to fit its column.
ELLIPSIS = "…"


def money(col: Column) -> Column:
    """Cast to the money type, ``decimal(24,10)``."""
    return col.cast(MONEY)


def exact_sum(col: Column | str) -> Column:
    """Sum of money that is zero (not null) when every input is null."""
    c = F.col(col) if isinstance(col, str) else col
    return money(F.coalesce(F.sum(c), F.lit(0)))


def per_day(total: Column, days: int) -> Column:
    """A window sum spread over a fixed number of days, as a double."""
    return total.cast("double") / F.lit(float(days))


def pct_change(a: Column, b: Column) -> Column:
    """``(a - b) / b * 100`` as a double; null when ``b`` is exactly zero.

    The difference is taken exactly when both sides are decimals; a negative
    ``b`` flips the sign, as plain arithmetic does.
    """
    return F.when(b != 0, F.try_divide((a - b).cast("double"), b.cast("double")) * F.lit(100.0))


def direction(pct: Column) -> Column:
    """'up' for a positive change, 'down' otherwise (no change too), null if undefined."""
    return F.when(pct > 0, F.lit("up")).when(pct.isNotNull(), F.lit("down"))


def usd_text(amount: Column) -> Column:
    """Dollars with two decimals and thousands separators: ``$1,234.50``, ``$-3.00``."""
    return F.concat(F.lit("$"), F.format_number(amount.cast("double"), 2))


def signed_pct_text(pct: Column) -> Column:
    """Signed percent with one decimal (``+0.0%``), or a dash when undefined."""
    return F.when(pct.isNull(), F.lit(UNDEFINED_TEXT)).otherwise(
        F.concat(F.call_function("format_number", pct, F.lit("+0.0;-0.0")), F.lit("%"))
    )


def fit_label(text: Column, width: int) -> Column:
    """Text of at most ``width`` code points; longer text keeps ``width - 1`` and an ellipsis."""
    return F.when(F.char_length(text) <= width, text).otherwise(
        F.concat(F.substring(text, 1, width - 1), F.lit(ELLIPSIS))
    )


def pad_right(text: Column, width: int) -> Column:
    """Left-align text in ``width`` code points; longer text is kept whole."""
    return F.concat(text, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(text))))


def pad_left(text: Column, width: int) -> Column:
    """Right-align text in ``width`` code points; longer text is kept whole."""
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.char_length(text))), text)
