"""Column expressions for timestamps, dates and calendar attributes.

The warehouse stores timestamps in UTC. Spark's built-in conversions between timestamps and dates depend on the session
time zone, so these functions use epoch arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Day and month names are right-padded with spaces to the length of the longest, "Wednesday" and "September".
CALENDAR_NAME_WIDTH = 9

_TIME_WITH_ZONE = r":\d+(?:\.\d*)? *[A-Za-z+-]"


def cast_timestamp(value: Column, data_type: DataType) -> Column:
    """Cast a timestamp, date or string of type ``data_type`` to a timestamp, assuming UTC if it has no time zone."""
    if isinstance(data_type, TimestampType):
        return value
    since_epoch = value.cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    utc_timestamp = F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))
    if isinstance(data_type, StringType):
        return F.when(value.rlike(_TIME_WITH_ZONE), value.cast("timestamp")).otherwise(
            utc_timestamp
        )
    return utc_timestamp


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional minutes from ``start`` to ``end``, or null if either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the hour of the day in UTC, from 0 to 23."""
    return F.pmod(epoch_hour(timestamp), F.lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the month in UTC."""
    return F.trunc(utc_day(timestamp), "month")


def date_key(day: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekend_flag(day: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false otherwise, including for null."""
    return F.coalesce(iso_weekday(day) >= 6, F.lit(False))


def day_name(day: Column | str) -> Column:
    """Return the English weekday name, padded to a fixed width."""
    return F.rpad(F.date_format(day, "EEEE"), CALENDAR_NAME_WIDTH, " ")


def month_name(day: Column | str) -> Column:
    """Return the English month name, padded to a fixed width."""
    return F.rpad(F.date_format(day, "MMMM"), CALENDAR_NAME_WIDTH, " ")
