"""Date and time arithmetic on ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in its daylight-saving gap. These expressions avoid that implicit conversion.
"""

import re
from datetime import datetime

from sensorloom.functions.sql import literal, matches
from sensorloom.model import DAY_PATTERN, HOUR_PATTERN, SHIFT_HOURS, SITE_ZONE

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"
_WIRE_TIME_PATTERN = f"{DAY_PATTERN}T{HOUR_PATTERN}:[0-5][0-9]:[0-5][0-9]Z"


def time_literal(timestamp: datetime | str | None) -> str:
    """Convert a datetime, ISO 8601 string or None to a ``timestamp_ntz`` SQL literal."""
    if timestamp is None:
        return "CAST(NULL AS timestamp_ntz)"
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp}'"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({timestamp} - {_EPOCH}) div {_ONE_MICROSECOND})"


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + ({micros}) * {_ONE_MICROSECOND})"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in fractional seconds."""
    return f"((({end} - {start}) div {_ONE_MICROSECOND}) / 1e6)"


def plus_seconds(timestamp: str, seconds: int) -> str:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return f"({timestamp} + INTERVAL '{seconds}' SECOND)"


def floor_time(timestamp: str, seconds: int) -> str:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return f"({timestamp} - pmod({epoch_micros(timestamp)}, {seconds * MICROS_PER_SECOND}) * {_ONE_MICROSECOND})"


def _fixed_offset(zone: str) -> str | None:
    """Return an interval literal for a fixed offset such as ``-05:00``, or None for any other zone.

    Applying an interval is much cheaper than a time zone lookup.
    """
    return (
        f"INTERVAL '{zone}' HOUR TO MINUTE"
        if re.fullmatch(r"[+-][0-9]{2}:[0-9]{2}", zone)
        else None
    )


def to_site_time(utc_time: str, zone: str = SITE_ZONE) -> str:
    """Convert a UTC timestamp to site-local time."""
    offset = _fixed_offset(zone)
    return (
        f"({utc_time} + {offset})"
        if offset
        else f"convert_timezone('UTC', {literal(zone)}, {utc_time})"
    )


def to_utc_time(local_time: str, zone: str = SITE_ZONE) -> str:
    """Convert a site-local timestamp to UTC."""
    offset = _fixed_offset(zone)
    return (
        f"({local_time} - {offset})"
        if offset
        else f"convert_timezone({literal(zone)}, 'UTC', {local_time})"
    )


def shift_for_hour(hour: str) -> str:
    """Map an hour of the day to its shift name."""
    branches = " ".join(
        f"WHEN {hour} < {hours.stop} THEN '{name}'"
        for name, hours in SHIFT_HOURS.items()
    )
    return f"CASE {branches} END"


def _format_iso_seconds(timestamp: str) -> str:
    return f"replace(substring_index(string({timestamp}), '.', 1), ' ', 'T')"


def format_wire_time(timestamp: str) -> str:
    """Format a timestamp in the device wire format, ``yyyy-MM-ddTHH:mm:ssZ``. The literal Z does not imply UTC."""
    return f"concat({_format_iso_seconds(timestamp)}, 'Z')"


def format_log_time(timestamp: str) -> str:
    """Format a timestamp in the log format, ``yyyy-MM-ddTHH:mm:ss.ffffff``."""
    return f"concat({_format_iso_seconds(timestamp)}, '.', lpad(string(pmod({epoch_micros(timestamp)}, {MICROS_PER_SECOND})), 6, '0'))"


def hour_label(day: str, hour: str) -> str:
    """Format a date and hour as an hourly directory name, ``yyyy-MM-dd--HH``."""
    return f"concat(string({day}), '--', lpad(string({hour}), 2, '0'))"


def parse_wire_time(text: str) -> str:
    """Parse a wire-format timestamp without time zone conversion, returning null if invalid."""
    return f"if({matches(text, _WIRE_TIME_PATTERN)}, try_cast(left({text}, 19) AS timestamp_ntz), NULL)"


def parse_day(text: str) -> str:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return f"if({matches(text, DAY_PATTERN)}, try_cast({text} AS date), NULL)"
