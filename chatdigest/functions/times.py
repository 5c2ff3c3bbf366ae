"""Conversions between Unix time, index timestamp strings and local dates and times.

The time zone is always an argument, so results never depend on the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    next_day,
    pmod,
    replace,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    try_to_timestamp,
    unix_millis,
    unix_seconds,
    when,
    year,
)

DEFAULT_ZONE = "Europe/Rome"
INDEX_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_YEAR_10000 = 253_402_300_800
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def to_millis(timestamp: str | datetime) -> int:
    """Convert a datetime or ISO 8601 string to Unix milliseconds, assuming UTC if it has no offset."""
    return to_micros(timestamp) // 1000


def to_micros(timestamp: str | datetime) -> int:
    """Like :func:`to_millis`, but return microseconds."""
    dt = datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - UNIX_EPOCH) // timedelta(microseconds=1)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional Unix seconds."""
    return timestamp.cast("double")


def truncate_to_seconds(epoch: Column) -> Column:
    """Truncate Unix time to whole seconds. Return null for NaN or values outside the years 1970 to 9999."""
    return when((epoch >= 0) & (epoch < _YEAR_10000), floor(epoch))


def local_iso_time(epoch: Column, zone: str = DEFAULT_ZONE) -> Column:
    """An epoch as the index spells it, such as ``2024-10-27T02:30:00.000+01``.

    The offset is that of the instant, so the two passes of a repeated autumn hour stay apart.
    """
    seconds = truncate_to_seconds(epoch)
    local_seconds = _local_epoch_seconds(timestamp_seconds(seconds), zone)
    local_timestamp = timestamp_add(
        "SECOND", local_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    formatted = replace(local_timestamp.cast("string"), lit(" "), lit("T"))
    return concat(formatted, lit(".000"), _format_utc_offset(local_seconds - seconds))


def parse_index_time(spelled: Column) -> Column:
    """Parse an index timestamp string, returning null if it is invalid."""
    return try_to_timestamp(spelled, lit(INDEX_TIME_FORMAT))


def index_millis(spelled: Column) -> Column:
    """Like :func:`parse_index_time`, but return Unix milliseconds."""
    return unix_millis(parse_index_time(spelled))


def local_date(millis: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert Unix milliseconds to the calendar date in ``zone``."""
    days = floor(
        _local_epoch_seconds(timestamp_millis(millis), zone) / _SECONDS_PER_DAY
    )
    return date_from_unix_date(days.cast("int"))


def local_hour(millis: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the hour of the day (0 to 23) in ``zone``."""
    return (
        pmod(
            _local_epoch_seconds(timestamp_millis(millis), zone), lit(_SECONDS_PER_DAY)
        )
        / _SECONDS_PER_HOUR
    ).cast("int")


def local_week(millis: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Return the week's start date (Monday) in ``zone``."""
    return date_sub(next_day(local_date(millis, zone), "Monday"), 7)


def utc_month(millis: Column) -> Column:
    """Return the UTC year and month as an integer, such as 202403."""
    utc_date = local_date(millis, "UTC")
    return year(utc_date) * 100 + month(utc_date)


def _local_epoch_seconds(timestamp: Column, zone: str) -> Column:
    """Return the timestamp's wall-clock time in ``zone`` as seconds since 1970-01-01 00:00."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def _format_utc_offset(offset: Column) -> Column:
    """Format a UTC offset given in seconds, for example as ``Z``, ``+02`` or ``+0530``."""
    minutes = (F.abs(offset) / 60).cast("int")
    sign = when(offset < 0, "-").otherwise("+")
    hours_part = lpad((minutes / 60).cast("int").cast("string"), 2, "0")
    minutes_part = when(minutes % 60 == 0, "").otherwise(
        lpad((minutes % 60).cast("string"), 2, "0")
    )
    return when(offset == 0, "Z").otherwise(concat(sign, hours_part, minutes_part))
