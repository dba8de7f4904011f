"""Date and time helpers. Day boundaries are in UTC, regardless of the session or system time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring_index,
    timestamp_seconds,
    to_date,
    trunc,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, flooring each to a whole second first."""
    return unix_seconds(end) - unix_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end) / 60


def month_start(date: Column | str) -> Column:
    """Return the first day of the month. It is cheap to compute and group by, so format it after aggregating."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(to_date(date).cast("string"), "-", 2)
