"""SQL date arithmetic for timezone-naive instrument timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def day_start(day: date) -> str:
    """Return a TIMESTAMP_NTZ literal for the start of `day`."""
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def year_month(timestamp: str) -> str:
    """Format a timestamp or date as `YYYY-MM`."""
    return f"substring_index(string(date({timestamp})), '-', 2)"


def days_since(origin: date, timestamp: str) -> str:
    """Return the fractional days from the start of `origin` to a timestamp."""
    return f"(double(cast({timestamp} - {day_start(origin)} AS DECIMAL(24, 6))) / {SECONDS_PER_DAY})"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to whole microseconds since 1970-01-01."""
    return f"bigint(cast({timestamp} - {day_start(date(1970, 1, 1))} AS DECIMAL(24, 6)) * {MICROS_PER_SECOND})"
