"""UTC date and time expressions. They use epoch arithmetic, so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    monthname,
    pmod,
    regexp_replace,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

from marketlake.functions.text import DASH, fill_null

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

# Valid range of epoch milliseconds, covering years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def date_label(timestamp: Column | str) -> Column:
    """Format a timestamp like '2025-04-07', or return a dash for null."""
    return fill_null(utc_date(timestamp).cast("string"), DASH)


def time_label(timestamp: Column | str) -> Column:
    """Format a timestamp like 'Apr 07, 16:05', or return a dash for null."""
    date = utc_date(timestamp)
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    day, hour, minute = (
        lpad(part.cast("string"), 2, "0")
        for part in (
            dayofmonth(date),
            floor(second_of_day / _SECONDS_PER_HOUR),
            floor(second_of_day % _SECONDS_PER_HOUR / 60),
        )
    )
    return fill_null(
        concat(monthname(date), lit(" "), day, lit(", "), hour, lit(":"), minute), DASH
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside years 1 to 9999."""
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_millis(millis))


def from_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with `Z` or an offset, else return null. Strings without a zone are ambiguous."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
