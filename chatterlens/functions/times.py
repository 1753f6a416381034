"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    trunc,
    unix_seconds,
    year,
)

from chatterlens.functions.values import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_slot(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_slot(timestamp, SECONDS_PER_HOUR), lit(24))


def format_report_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for reports, e.g. ``Sat Mar 05 08:04:09 UTC 2022``."""
    day = utc_day(timestamp)
    return format_string(
        "%s %02d:%02d:%02d UTC %d",
        date_format(day, "EEE MMM dd"),
        utc_hour(timestamp),
        pmod(time_slot(timestamp, 60), lit(60)),
        pmod(unix_seconds(timestamp), lit(60)),
        year(day),
    )
