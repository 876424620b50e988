"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc, when

from rosterline.functions.text import matches_whole

_TIMESTAMP_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime."""
    return lit(value and value.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for invalid input."""
    return when(matches_whole(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def month_of(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(ts.cast("date"), "month")


def microseconds(ts: Column) -> Column:
    """Return the exact number of microseconds since the Unix epoch."""
    return (_elapsed_seconds(timestamp(datetime(1970, 1, 1)), ts) * 1_000_000).cast(
        "long"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional number of seconds from ``start`` to ``end``."""
    return _elapsed_seconds(start, end).cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return seconds_between(start, end) / 3_600


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    return seconds_between(start, end) / 86_400


def _elapsed_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(19,6)")
