"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TimestampLike = Column | str | datetime


def as_timestamp(value: TimestampLike) -> Column:
    """Convert a column, column name or timezone-aware datetime to a timestamp column."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value.isoformat()} needs a time zone")
        return F.lit(value)
    return F.col(value) if isinstance(value, str) else value


def micros(value: TimestampLike) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.unix_micros(as_timestamp(value))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def time_bucket(value: TimestampLike, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` containing a timestamp."""
    return floor_div(micros(value), seconds * MICROS_PER_SECOND)


def bucket_start(bucket: Column, seconds: int) -> Column:
    """Return the start timestamp of a ``time_bucket``."""
    return F.timestamp_micros(bucket * (seconds * MICROS_PER_SECOND))


def floor_time(value: TimestampLike, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other ``seconds`` interval."""
    return bucket_start(time_bucket(value, seconds), seconds)


def utc_date(value: TimestampLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(value, DAY).cast("int"))


def micros_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return micros(end) - micros(start)


def as_seconds(microseconds: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return microseconds / MICROS_PER_SECOND


def seconds_between(start: TimestampLike, end: TimestampLike) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return as_seconds(micros_between(start, end))


def add_seconds(value: TimestampLike, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        micros(value) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )
