"""Strict parsers for strings from tills, weather feeds and spreadsheets. Malformed input yields null."""

from __future__ import annotations

import re

from tillcast.functions.sql import literal, is_in

ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"

_CLOCK_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_UTC_OFFSET = r"[+-]((0\d|1[0-7])[0-5]\d|1800)"
_HOUR_STRINGS = sorted(
    {hour_str for hour in range(24) for hour_str in (str(hour), f"{hour:02}")}
)


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"rlike({text}, {literal(anchored_pattern)})"


def parse_date(text: str, date_format: str = ISO_DATE) -> str:
    """Parse a valid date that exactly matches ``date_format``, a pattern built from ``yyyy``, ``MM`` and ``dd``."""
    pattern = re.sub(
        "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    )
    parts = ", ".join(
        f"substr({text}, {date_format.index(part) + 1}, {len(part)})"
        for part in ISO_DATE.split("-")
    )
    iso_text = text if date_format == ISO_DATE else f"concat_ws('-', {parts})"
    return f"if({matches(text, pattern)}, try_cast({iso_text} AS date), NULL)"


def parse_local_time(text: str) -> str:
    """Parse the first 19 characters (``yyyy-MM-dd HH:mm:ss``) as a local timestamp, ignoring any UTC offset."""
    local_text = f"substr({text}, 1, 19)"
    return f"if({matches(local_text, _CLOCK_TIME)}, try_cast({local_text} AS timestamp_ntz), NULL)"


def parse_utc_time(text: str, to_zone: str = "UTC") -> str:
    """Parse a ``yyyy-MM-dd HH:mm:ss +HHmm`` timestamp and convert it to local time in ``to_zone``."""
    offset = f"try_cast(substr({text}, 21) AS int)"
    offset_interval = f"INTERVAL 1 MINUTE * ({offset} div 100 * 60 + {offset} % 100)"
    utc = f"try_cast(substr({text}, 1, 19) AS timestamp_ntz) - {offset_interval}"
    timestamp = f"if({matches(text, f'{_CLOCK_TIME} {_UTC_OFFSET}')}, {utc}, NULL)"
    return (
        timestamp
        if to_zone == "UTC"
        else f"convert_timezone('UTC', {literal(to_zone)}, {timestamp})"
    )


def parse_hour(text: str) -> str:
    """Parse the hour from a time such as ``9:05:00``: one or two digits, 0 to 23, before the first colon.

    This runs on every till line, so it uses a set lookup instead of a regex. The cast is outside the conditional so
    that Spark extracts the substring only once.
    """
    hour = f"trim(substring_index({text}, ':', 1))"
    return f"(if({is_in(hour, _HOUR_STRINGS)}, 1, NULL) * try_cast({hour} AS int))"


def parse_integer(text: str, max_digits: int) -> str:
    """Parse an integer of up to ``max_digits`` digits, with an optional minus sign."""
    return f"if({matches(text, f'-?[0-9]{{1,{max_digits}}}')}, try_cast({text} AS bigint), NULL)"


def parse_cents(text: str) -> str:
    """Parse an integer amount in cents of up to 12 digits. Refunds are negative."""
    return parse_integer(text, 12)


def parse_decimal(text: str, signed: bool = True) -> str:
    """Parse a number that uses either a point or a comma as the decimal separator."""
    pattern = ("-?" if signed else "") + "[0-9]+([.,][0-9]+)?"
    return f"if({matches(text, pattern)}, try_cast(replace({text}, ',', '.') AS double), NULL)"


def parse_percent(text: str) -> str:
    """Parse a percentage such as ``9,5`` into a fraction, ignoring surrounding spaces."""
    return f"({parse_decimal(f'trim({text})', signed=False)} / 100)"
