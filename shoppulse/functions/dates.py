"""Date and hour columns.

Log times are epoch milliseconds.  Their day and hour are computed with
integer arithmetic on the epoch value, so they are UTC whatever the
session time zone, stay inside whole-stage code generation, and let a day
filter become a range filter on ``ts`` that Parquet can prune by.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_date(ts: Column | str) -> Column:
    """UTC date ``yyyy-MM-dd`` of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ts) / DAY_MS).cast("int")).cast("string")


def log_hour(ts: Column | str) -> Column:
    """UTC hour ``HH`` (00 to 23) of an epoch-millisecond value."""
    hour = F.floor(F.pmod(_col(ts), F.lit(DAY_MS)) / HOUR_MS)
    return F.lpad(hour.cast("string"), 2, "0")


def parse_day(day: str) -> _dt.date:
    """Validate a ``yyyy-MM-dd`` parameter; raises ``ValueError`` otherwise."""
    if not isinstance(day, str) or len(day) != 10:
        raise ValueError(f"day must be yyyy-MM-dd, got {day!r}")
    return _dt.datetime.strptime(day, "%Y-%m-%d").date()


def day_bounds_ms(day: str, days: int = 1) -> tuple[int, int]:
    """Epoch-millisecond range ``[start, end)`` covering ``days`` days from ``day``."""
    start = parse_day(day)
    epoch = _dt.date(1970, 1, 1)
    lo = (start - epoch).days * DAY_MS
    return lo, lo + days * DAY_MS


def shift_day(day: str, n: int) -> str:
    """Add ``n`` days to a ``yyyy-MM-dd`` string."""
    return (parse_day(day) + _dt.timedelta(days=n)).isoformat()


def ts_on_days(ts: Column | str, day: str, days: int = 1) -> Column:
    """Predicate: epoch-ms ``ts`` falls on ``days`` UTC days starting at ``day``."""
    lo, hi = day_bounds_ms(day, days)
    c = _col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def create_parts(create_time: Column | str) -> tuple[Column, Column]:
    """Date and hour of an order's ``create_time``.

    The text must split on a single space into exactly two parts; the date
    is the first part and the hour the second part's text before its first
    ``:``.  Anything else (``T``-separated, date only, NULL) gives NULLs.
    """
    parts = F.split(_col(create_time), " ", -1)
    ok = F.size(parts) == 2
    date = F.when(ok, F.get(parts, 0))
    hour = F.when(ok, F.substring_index(F.get(parts, 1), ":", 1))
    return date, hour


def created_on(create_time: Column | str, day: str) -> Column:
    """Cheap, pushable prefix test for orders created on ``day``.

    It is necessary, not sufficient: combine it with :func:`create_parts`.
    """
    parse_day(day)
    return _col(create_time).startswith(day + " ")


def day_of(date_text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` parse to DATE, NULL when it does not parse."""
    c = _col(date_text)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
