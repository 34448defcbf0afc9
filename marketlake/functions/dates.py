"""Date arithmetic and parsing that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.numbers import as_column

_SECONDS_PER_DAY = 86_400
_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)\z"
_ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d++)?)?" + _OFFSET


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date. In UTC, Australian sessions run Sunday to Thursday."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(day) * 12 + F.month(day)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date; return null for anything else."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; return null for anything else."""
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    return F.when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def offset_minutes(text: Column | str) -> Column:
    """Return the offset, in minutes ahead of UTC, of a string that ``parse_instant`` accepts."""
    offset = F.regexp_extract(text, _OFFSET, 1)
    local_midnight = F.concat(F.lit("1970-01-01T00:00:00"), offset).try_cast(
        "timestamp"
    )
    return (-F.unix_seconds(local_midnight) / 60).cast("int")


def parse_local_date(text: Column | str) -> Column:
    """Parse the date part of an ISO 8601 timestamp, ignoring its offset."""
    return as_column(text).substr(1, 10).try_cast("date")
