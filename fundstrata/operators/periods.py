"""Temporal joins and merges over versions valid in the half-open interval [``start_at``, ``end_at``).

A null ``end_at`` means the version is open-ended. Versions of one key may overlap or leave gaps.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    timestamp_micros,
    unix_micros,
    when,
)

from fundstrata.functions.dates import date_array, utc_day
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import latest_per_key
from fundstrata.operators.sequences import with_earlier_max

_FOREVER_MICROS = 2**63 - 1


def _before_end(time_col: str, end_col: str) -> Column:
    return col(end_col).isNull() | (col(time_col) < col(end_col))


def _first_close_on_or_after(time_col: str) -> Column:
    """Return the first day whose close (00:00 UTC of the next day) is at or after ``time_col``."""
    return utc_day(timestamp_micros(unix_micros(time_col) - 1))


def versions_at_close(
    versions_df: DataFrame, key: str, days: Sequence[dt.date], output_col: str
) -> DataFrame:
    """Return each key's latest-starting version valid at the close of each day, with the day in ``output_col``."""
    from_day = _first_close_on_or_after("start_at")
    until_day = _first_close_on_or_after("end_at")
    valid_days = F.filter(
        date_array(days),
        lambda day: (from_day <= day) & (until_day.isNull() | (day < until_day)),
    )
    return latest_per_key(
        versions_df.withColumn(output_col, explode(valid_days)),
        [output_col, key],
        ["start_at"],
    )


def join_at_close_of_day(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    day_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the version of ``key`` valid at 00:00 UTC after each row's ``day_col``.

    This is a point-in-time join. If several versions are valid, the latest-starting one is used; if
    none is, the values are null. Both sides are deduplicated to day granularity before the join, so
    the work per key is bounded by the number of days, regardless of its row and version counts.
    """
    intervals_df = versions_df.select(
        key,
        "start_at",
        *value_cols,
        _first_close_on_or_after("start_at").alias("__from"),
        _first_close_on_or_after("end_at").alias("__until"),
    ).filter(_before_end("__from", "__until"))
    intervals_df = latest_per_key(
        intervals_df, [key, "__from", "__until"], ["start_at"]
    )
    valid_on_day = (col("__from") <= col(day_col)) & _before_end(day_col, "__until")
    matched_df = skew_join(
        intervals_df, df.select(key, day_col).distinct(), [key], condition=valid_on_day
    )
    lookup_df = latest_per_key(matched_df, [key, day_col], ["start_at"]).select(
        key, day_col, *value_cols
    )
    return skew_join(df, lookup_df, [key, day_col], "left")


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_period: tuple[str, str],
    right_period: tuple[str, str],
) -> DataFrame:
    """Join rows with the same ``key`` whose periods, given as (start, end) column names, overlap.

    Two periods overlap if and only if one starts within the other, so each pair is matched once, on
    the day of its later start. Periods that share no day are never compared.
    """
    left = left.filter(_before_end(*left_period))
    right = right.filter(_before_end(*right_period))
    left_later_df = _join_starting_within(
        left, left_period[0], right, right_period, key
    )
    right_later_df = _join_starting_within(
        right, right_period[0], left, left_period, key
    )
    return left_later_df.unionByName(
        right_later_df.filter(col(right_period[0]) > col(left_period[0]))
    )


def _join_starting_within(
    points_df: DataFrame,
    time_col: str,
    periods_df: DataFrame,
    period_cols: tuple[str, str],
    key: str,
) -> DataFrame:
    start_col, end_col = period_cols
    points_df = points_df.withColumn("__day", utc_day(time_col))
    overlaps_day = (utc_day(start_col) <= col("__day")) & (
        col(end_col).isNull() | (col("__day") <= utc_day(end_col))
    )
    daily_df = skew_join(
        periods_df,
        points_df.select(key, "__day").distinct(),
        [key],
        condition=overlaps_day,
    )
    in_period = (col(start_col) <= col(time_col)) & _before_end(time_col, end_col)
    return skew_join(points_df, daily_df, [key, "__day"], condition=in_period).drop(
        "__day"
    )


def merge_periods(versions_df: DataFrame, key: str) -> DataFrame:
    """Merge each key's adjacent or overlapping versions into (key, start_at, end_at, versions).

    A key's versions must have distinct start times. Versions with an empty validity interval are ignored.
    """
    intervals_df = versions_df.filter(_before_end("start_at", "end_at")).select(
        key,
        "start_at",
        coalesce(unix_micros("end_at"), lit(_FOREVER_MICROS)).alias("end_micros"),
    )
    intervals_df = with_earlier_max(
        intervals_df, [key], "start_at", col("end_micros"), "reached"
    )
    after_gap = col("reached").isNull() | (col("reached") < unix_micros("start_at"))
    intervals_df = intervals_df.withColumn("opens", when(after_gap, col("start_at")))
    intervals_df = with_earlier_max(
        intervals_df, [key], "start_at", col("opens"), "opened"
    )
    return intervals_df.groupBy(key, coalesce("opens", "opened").alias("start_at")).agg(
        timestamp_micros(nullif(F.max("end_micros"), lit(_FOREVER_MICROS))).alias(
            "end_at"
        ),
        count("*").alias("versions"),
    )
