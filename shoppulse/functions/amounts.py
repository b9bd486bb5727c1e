"""Money, ages and percentages."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..schemas import MONEY
from .dates import _col, day_of


def parse_amount(text: Column | str) -> Column:
    """Decimal(18,2) of a money text with surrounding spaces removed; NULL if not a number."""
    return F.trim(_col(text)).try_cast(MONEY)


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole 365-day periods from ``birthday`` to ``as_of`` (both ``yyyy-MM-dd``).

    Leap days are ignored, as the shop's age rule does, so someone born
    2000-01-20 is 20 on 2020-01-15.  NULL when either date does not parse.
    """
    days = F.datediff(day_of(as_of), day_of(birthday))
    return (days / 365).cast("int")


def share_pct(n: Column | str, total: Column | str) -> Column:
    """``n * 100 / total`` rounded half up to one decimal; 0.0 when ``total`` is 0.

    Computed in exact integer arithmetic, so 1 of 3 is 33.3 and 1 of 8 is 12.5.
    """
    n, total = _col(n).cast("long"), _col(total).cast("long")
    tenths = F.floor(F.try_divide(n * 2000 + total, total * 2))
    return F.when(total > 0, (tenths / 10.0).cast("double")).otherwise(F.lit(0.0))
