"""Conversions between wall-clock times, instants and timestamp strings.

Spark uses the session time zone to cast between ``timestamp_ntz`` and ``timestamp``, as do
``date_trunc``, ``date_format`` and ``timestampdiff``. These functions use epoch microseconds
instead, so a job produces the same results wherever it runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    shiftright,
    substring_index,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    when,
)

DEFAULT_ZONE = "Asia/Shanghai"

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# Proxy dates with the same UTC offsets as the minimum and maximum 64-bit microsecond timestamps.
_SAFE_TIMESTAMP_BOUNDS = (datetime(1, 12, 21), datetime(9999, 1, 10))
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{0,6})?\z"


def now(zone: str) -> datetime:
    """Return the current wall-clock time in ``zone`` as a naive datetime."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a naive datetime to microseconds since the epoch."""
    return (value - EPOCH if isinstance(value, datetime) else value) // MICROSECOND


def wall_time_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def to_wall_micros(wall_time: Column) -> Column:
    """Convert a wall-clock time to microseconds since 1970-01-01 00:00."""
    return call_function(
        "div", wall_time - wall_time_literal(EPOCH), expr(_ONE_MICROSECOND)
    )


def from_wall_micros(micros: Column) -> Column:
    """Convert microseconds to a wall-clock time. Inverse of :func:`to_wall_micros`."""
    return wall_time_literal(EPOCH) + micros * expr(_ONE_MICROSECOND)


def to_instant(wall_time: Column, zone: str) -> Column:
    """Convert a wall-clock time in ``zone`` to an instant."""
    return to_utc_timestamp(timestamp_micros(to_wall_micros(wall_time)), zone)


def overflows_instant(wall_time: Column, zone: str) -> Column:
    """Check whether converting a wall-clock time in ``zone`` to an instant would overflow the timestamp range."""
    offset_at_min, offset_at_max = (
        to_micros(ZoneInfo(zone).utcoffset(bound)) for bound in _SAFE_TIMESTAMP_BOUNDS
    )
    return ~to_wall_micros(wall_time).between(
        -(2**63) + max(offset_at_min, 0), 2**63 - 1 + min(offset_at_max, 0)
    )


def to_wall_time(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in ``zone``."""
    return from_wall_micros(unix_micros(from_utc_timestamp(instant, zone)))


def local_day(instant: Column, zone: str) -> Column:
    """Return the local date of an instant in ``zone``."""
    return to_wall_time(instant, zone).cast("date")


def floor_micros(micros: Column, step: timedelta) -> Column:
    """Round microseconds down to a multiple of ``step``, including negative (pre-1970) values."""
    return micros - pmod(micros, lit(to_micros(step)))


def floor_instant(instant: Column, step: timedelta) -> Column:
    """Round an instant down to a UTC-aligned ``step`` boundary."""
    return timestamp_micros(floor_micros(unix_micros(instant), step))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds between two wall-clock times, rounded down."""
    elapsed_micros = to_wall_micros(end) - to_wall_micros(start)
    return call_function(
        "div", floor_micros(elapsed_micros, SECOND), lit(to_micros(SECOND))
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp + seconds * expr("INTERVAL '1' SECOND")


def midpoint(start: Column, end: Column) -> Column:
    """Return the midpoint of ``start`` and ``end``, rounded down to a whole number of seconds from ``start``."""
    return add_seconds(start, shiftright(seconds_between(start, end), 1))


def format_seconds(wall_time: Column) -> Column:
    """Format a wall-clock time as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return substring_index(wall_time.cast("string"), ".", 1)


def format_micros(wall_time: Column) -> Column:
    """Format a wall-clock time as ``YYYY-MM-DD HH:MM:SS.ffffff``, always with six fractional digits."""
    fraction = pmod(to_wall_micros(wall_time), lit(to_micros(SECOND))).cast("string")
    return concat(format_seconds(wall_time), lit("."), lpad(fraction, 6, "0"))


def parse_wall_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with up to six fractional digits, returning null for any other input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
