"""Calendar arithmetic on epoch seconds, independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numbers import as_column

MINUTE = 60
HOUR = 3600
DAY = 86400


def day_start_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return calendar.timegm(day.timetuple())


def is_on_day(seconds: Column | str, day: date) -> Column:
    """Return whether a time falls on a UTC day, as a range filter to allow predicate pushdown."""
    return as_column(seconds).between(
        day_start_epoch(day), day_start_epoch(day) + DAY - 1
    )


def is_valid_epoch_seconds(number: Column | str) -> Column:
    """Return whether a number is in range for epoch seconds, rejecting millisecond timestamps."""
    number = as_column(number)
    return (number >= 0) & (number < 2**31)


def epoch_day(seconds: Column | str) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.floor(as_column(seconds) / DAY).cast("int")


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(epoch_day(seconds))


def hour_of_day(seconds: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return (F.pmod(seconds, DAY) / HOUR).cast("int")


def is_weekend(seconds: Column | str) -> Column:
    """Return whether a time falls on a Saturday or Sunday."""
    return F.weekday(utc_day(seconds)) >= int(calendar.SATURDAY)


def to_local_seconds(seconds: Column | str, time_zone: Column | str) -> Column:
    """Shift epoch seconds by the zone's UTC offset, so the functions above use local time."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(seconds), as_column(time_zone))
    )


def time_label(seconds: Column | str, *, twelve_hour: bool) -> Column:
    """Format epoch seconds as a chart label such as ``2022-11-06 13-05-09``.

    The 12-hour format has no AM or PM, so 01:05 and 13:05 share a label.
    """
    hour = hour_of_day(seconds)
    return F.format_string(
        "%s %02d-%02d-%02d",
        utc_day(seconds).cast("string"),
        F.pmod(hour - 1, 12) + 1 if twelve_hour else hour,
        F.floor(F.pmod(seconds, HOUR) / MINUTE),
        F.pmod(seconds, MINUTE),
    )


def day_label(seconds: Column | str) -> Column:
    """Format epoch seconds as month and day, such as ``11-06``."""
    return F.substring(utc_day(seconds).cast("string"), -5, 5)
