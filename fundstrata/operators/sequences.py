"""Skew-resistant lag, lead and running maximum that avoid shuffling all of a key's rows into one task.

A record can have any number of timestamped versions, so ``Window.partitionBy(key)`` is unbounded, and so is a
burst within one hour. These operators partition by second first. Only one or two rows per second then enter
the hourly window, and only one or two rows per hour enter the key-level window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, lead, lit, unix_seconds, when

from fundstrata.functions.dates import epoch_hour
from fundstrata.functions.names import quote_identifiers, column


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value: Column,
    name: str,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Add ``value`` from the key's previous row, ordered by ``time`` and then ``ties``, like ``lag``."""
    return _with_adjacent_value(
        rows, keys, time, [column(time).asc(), *ties], value, name
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], time: str, value: Column, name: str
) -> DataFrame:
    """Add ``value`` from the key's next row, ordered by ``time``, like ``lead``."""
    return _with_adjacent_value(rows, keys, time, [column(time).desc()], value, name)


def _with_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    order_by: Sequence[Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Compute ``lag(value)`` over successively coarser windows: second, hour, then the whole key.

    Only the first and last rows of a time bucket enter the next window. Interior rows stay partitioned
    by second to avoid skew.
    """
    is_first = col("__first")
    is_last = col("__last")
    epoch_second = unix_seconds(column(time))
    rows = rows.withColumns({"__first": lit(True), "__last": lit(True), name: value})
    for bucket in (epoch_second, epoch_hour(time), lit(0)):
        window = Window.partitionBy(
            *quote_identifiers(keys), "__span", "__resting"
        ).orderBy(*order_by)
        rows = rows.withColumns(
            {"__span": bucket, "__resting": when(~is_first & ~is_last, epoch_second)}
        ).withColumns(
            {
                name: when(is_first, lag(value).over(window)).otherwise(column(name)),
                "__first": is_first & lag(is_first).over(window).isNull(),
                "__last": is_last & lead(is_last).over(window).isNull(),
            }
        )
    return rows.drop("__span", "__resting", "__first", "__last")


def with_earlier_max(
    rows: DataFrame, keys: Sequence[str], time: str, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` over the key's preceding rows. Keys and times must not be null."""

    def max_over_preceding(
        expr: Column | str, partition_cols: list[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(
            *quote_identifiers([*keys, *partition_cols])
        ).orderBy(column(order_col))
        return F.max(expr).over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucketed_df = rows.withColumns(
        {"__hour": epoch_hour(time), "__second": unix_seconds(column(time))}
    )
    seconds_df = bucketed_df.groupBy(
        *quote_identifiers(keys), "__hour", "__second"
    ).agg(F.max(value).alias("__own"))
    hours_df = seconds_df.groupBy(*quote_identifiers(keys), "__hour").agg(
        F.max("__own").alias("__carried")
    )
    seconds_df = seconds_df.join(
        hours_df.withColumn("__carried", max_over_preceding("__carried", [], "__hour")),
        [*keys, "__hour"],
    )
    seconds_df = seconds_df.withColumn(
        "__carried",
        greatest("__carried", max_over_preceding("__own", ["__hour"], "__second")),
    )
    return (
        bucketed_df.join(seconds_df, [*keys, "__hour", "__second"])
        .withColumn(
            name,
            greatest(
                "__carried", max_over_preceding(value, ["__hour", "__second"], time)
            ),
        )
        .drop("__hour", "__second", "__own", "__carried")
    )
