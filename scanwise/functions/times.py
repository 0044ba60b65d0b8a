"""Exact arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_micros`` and ``timestamp_diff`` use the session time zone, which shifts
timestamps around daylight saving transitions. These expressions are independent of the time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, pmod

# Durations in microseconds.
MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def within(time_col: str, start: datetime, end: datetime) -> Column:
    """Check whether ``start <= time_col < end``."""
    return (col(time_col) >= timestamp_literal(start)) & (
        col(time_col) < timestamp_literal(end)
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    """Add a microsecond offset, which may be negative, to a timestamp."""
    return timestamp + expr(_MICROSECOND) * micros


def floor_time(timestamp: Column, width_micros: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket of the given width."""
    return add_micros(timestamp, -pmod(epoch_micros(timestamp), lit(width_micros)))
