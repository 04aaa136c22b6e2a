"""Conversions between timestamps and UTC dates, independent of the session time zone."""

import calendar
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from fundstrata.functions.names import column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(column(instant)) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on a date."""
    return timestamp_seconds(unix_date(column(day)).cast("long") * SECONDS_PER_DAY)


def epoch_hour(instant: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(column(instant)) / SECONDS_PER_HOUR)


def day_stamp(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, as used in file names and extraction cursors."""
    return date_format(column(day), "yyyyMMdd")


def date_literal(day: dt.date | None) -> Column:
    """Return a literal that is typed as a date even when it is null."""
    return lit(day and day.isoformat()).cast("date")


def date_array(days: Iterable[dt.date]) -> Column:
    """Return a literal array of dates."""
    return expr(f"array({', '.join(repr(day.isoformat()) for day in days)})").cast(
        "array<date>"
    )


def month_ends(first_month: dt.date, num_months: int) -> list[dt.date]:
    """Return ``num_months`` consecutive month-end dates, starting with the month of ``first_month``."""
    end_dates, day = [], first_month
    for _ in range(num_months):
        end_dates.append(day.replace(day=calendar.monthrange(day.year, day.month)[1]))
        day = end_dates[-1] + dt.timedelta(days=1)
    return end_dates
