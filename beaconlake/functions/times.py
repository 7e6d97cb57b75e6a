"""Timestamp arithmetic in integer microseconds to avoid rounding errors at boundaries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_micros, to_date, unix_micros

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
_MICROS_PER_SECOND = 1_000_000


def period_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its period. Periods are aligned to the Unix epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(
        micros - pmod(micros, lit(seconds).cast("bigint") * _MICROS_PER_SECOND)
    )


def minute_start(timestamp: Column | str) -> Column:
    return period_start(timestamp, MINUTE)


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp)
        + lit(minutes).cast("bigint") * (MINUTE * _MICROS_PER_SECOND)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (seconds_between(start, end) / MINUTE).cast("bigint")


def format_day(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``, matching the traffic table's day key."""
    return to_date(day).cast("string")
