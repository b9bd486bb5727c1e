"""Column expressions shared by all jobs; each returns a ``Column``."""

from .amounts import age_years, parse_amount, share_pct
from .dates import (DAY_MS, HOUR_MS, MINUTE_MS, create_parts, created_on, day_bounds_ms,
                    day_of, log_date, log_hour, parse_day, shift_day, ts_on_days)
from .text import TOKEN_PATTERN, alert_id, has_all_tokens, mask_phone, search_tokens

__all__ = [
    "DAY_MS", "HOUR_MS", "MINUTE_MS", "TOKEN_PATTERN", "age_years", "alert_id",
    "create_parts", "created_on", "day_bounds_ms", "day_of", "has_all_tokens",
    "log_date", "log_hour", "mask_phone", "parse_amount", "parse_day", "search_tokens",
    "share_pct", "shift_day", "ts_on_days",
]
