"""Calendar attributes and date arithmetic for ``date`` and ``timestamp_ntz`` values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from tillcast.functions.sql import literal

# Labels used in the revenue breakdown. Seasons map to calendar quarters.
SEASONS = "Winter Spring Summer Fall".split()
MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

CALENDAR_LEVELS = ("cal_year", "season", "month_name", "iso_week", "weekday_name")


def calendar_columns(day: str) -> dict[str, str]:
    """Return calendar attribute expressions, coarsest first. The year is the calendar year, not the ISO week year."""
    exprs = (
        f"year({day})",
        f"get({literal(SEASONS)}, quarter({day}) - 1)",
        f"get({literal(MONTHS)}, month({day}) - 1)",
        f"weekofyear({day})",
        f"get({literal(WEEKDAYS)}, weekday({day}))",
    )
    return dict(zip(CALENDAR_LEVELS, exprs))


def at_day_offset(timestamp: str, days: int = 0, hour: str | int = 0) -> str:
    """Return the start of ``hour`` on the date ``days`` days after ``timestamp``."""
    return f"(cast(date_add(date({timestamp}), {days}) AS timestamp_ntz) + INTERVAL 1 HOUR * ({hour}))"


def epoch_days(timestamp: str) -> str:
    """Return the fractional number of days since 1970-01-01."""
    return f"(bigint(cast({timestamp} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00') / 86400)"


def lead_day(origin: str, day: str) -> str:
    """Return the 1-based index of ``day`` in a forecast that starts on ``origin``."""
    return f"(datediff({day}, {origin}) + 1)"


def between_dates(day: str, start: date, end: date) -> str:
    """Check whether ``day`` is between ``start`` and ``end``, inclusive."""
    return f"({day} BETWEEN {literal(start)} AND {literal(end)})"


def in_any_interval(day: str, intervals: Iterable[tuple[date, date]]) -> str:
    """Return 1 if ``day`` is in any of the inclusive intervals, else 0. Overlapping intervals count once."""
    condition = " OR ".join(between_dates(day, start, end) for start, end in intervals)
    return f"if({condition or 'false'}, 1, 0)"
