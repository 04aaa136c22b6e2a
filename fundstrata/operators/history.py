"""Slowly changing dimension (SCD Type 2) history built from dated change feeds and snapshots.

A history contains the feed's key and value columns, ``start_at`` and an exclusive ``end_at`` that is null
while the version is open. Feeds are first deduplicated to one row per key and date, and hot keys are
deduplicated before their rows are shuffled to a single task. Downstream windows therefore process at
most one row per key and calendar day, however skewed the feed is.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    explode,
    lag,
    lead,
    lit,
    struct,
    upper,
    when,
)

from fundstrata.functions.dates import date_literal
from fundstrata.functions.names import quote_identifiers, column
from fundstrata.operators.frames import distinct_dates, with_next_date
from fundstrata.operators.latest import latest_per_key
from fundstrata.operators.quality import drop_null_keys

# Change feed action types.
INSERTED = "INSERTED"
UPDATED = "UPDATED"
DELETED = "DELETED"

# Column holding the earliest change date to process for each key.
SINCE = "__since"

_HOT_KEY_THRESHOLD = 10_000


@dataclass(frozen=True)
class FeedLayout:
    """Column roles for a feed. Columns not listed here are ignored.

    Attributes:
        keys: Business key columns that identify a record.
        values: Tracked columns, compared with exact null-safe equality to detect changes.
        action: Column holding ``DELETED`` (case-insensitive) for deletes. If unset, every row is an upsert.
        date: Date column that orders a record's rows.
        arrival: Tie-breaker columns for rows with the same key and date; the highest value takes precedence.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    action: str | None = None
    date: str = "snapshot_date"
    arrival: tuple[str, ...] = ("load_dts", "source_file")

    def up_to(self, *required_cols: str) -> "FeedLayout":
        """Return a layout that prunes value columns after the last required one, so they are not read or shuffled.

        The pruned columns could only break ties between rows that match on all required columns.
        """
        return replace(
            self,
            values=self.values[
                : max(map(self.values.index, required_cols), default=-1) + 1
            ],
        )

    def is_delete(self) -> Column:
        """Return a predicate that is true for deletes and false for all other rows."""
        return (
            upper(column(self.action)).eqNullSafe(DELETED)
            if self.action
            else lit(False)
        )

    def precedence(self) -> list[Column]:
        """Return the tie-breakers for rows with the same key and date: arrival, delete flag, then values."""
        return [*map(column, self.arrival), self.is_delete(), *map(column, self.values)]

    def payload(self) -> Column:
        """Return the value columns as a single comparable struct."""
        return struct(*quote_identifiers(self.values))

    def record(self) -> list[str]:
        """Return the key and value column names, quoted for ``select``."""
        return quote_identifiers([*self.keys, *self.values])

    def timeline(self, date_col: str | None = None) -> WindowSpec:
        """Return a window partitioned by key and ordered by date."""
        return Window.partitionBy(*quote_identifiers(self.keys)).orderBy(
            column(date_col or self.date)
        )


def filter_valid_rows(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Drop rows with a null date or a null in any key column."""
    return drop_null_keys(feed, [*layout.keys, layout.date])


def latest_daily_rows(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Deduplicate to the highest-precedence row per key and date."""
    return latest_per_key(
        filter_valid_rows(feed, layout),
        [*layout.keys, layout.date],
        layout.precedence(),
    )


def _deduplicate_hot_keys(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return valid rows with hot keys deduplicated to one row per date. Other rows are not shuffled."""
    valid_df = filter_valid_rows(feed, layout).withColumn(
        "__hash", F.hash(*quote_identifiers(layout.keys))
    )
    hot_hashes = broadcast(
        valid_df.groupBy("__hash").count().filter(col("count") > _HOT_KEY_THRESHOLD)
    )
    deduped_df = latest_daily_rows(
        valid_df.join(hot_hashes, "__hash", "left_semi"), layout
    )
    # This join removes no rows, but lets Spark prune the window and its shuffle when there are no hot keys.
    deduped_df = deduped_df.join(hot_hashes, "__hash", "left_semi")
    return (
        valid_df.join(hot_hashes, "__hash", "left_anti")
        .union(deduped_df)
        .drop("__hash")
    )


def repartition_by_key(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Repartition a stored feed's valid rows by key, so daily deduplication and per-key windows share one shuffle.

    Hot keys are deduplicated first. There is at least one partition per input split, so task size does
    not grow with the feed.
    """
    keys = quote_identifiers(layout.keys)
    num_partitions = max(
        feed.rdd.getNumPartitions(),
        int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Sort before the shuffle: rows with the same key repeat most values and compress much better when adjacent.
    return (
        _deduplicate_hot_keys(feed, layout)
        .sortWithinPartitions(*keys, column(layout.date))
        .repartition(num_partitions, *keys)
    )


def latest_rows(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return the highest-precedence row on each key's latest date, which may be a delete."""
    return latest_per_key(
        filter_valid_rows(feed, layout),
        layout.keys,
        [layout.date, *layout.precedence()],
    )


def current_rows(history: DataFrame) -> DataFrame:
    """Return the open versions (null ``end_at``)."""
    return history.filter(col("end_at").isNull())


def history_union(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Union and deduplicate a live history table and its archive. Open archive rows are stale and are excluded."""
    closed_versions = archive.filter(col("end_at").isNotNull())
    return live.unionByName(closed_versions, allowMissingColumns=True).distinct()


def history_from_changes(
    changes: DataFrame,
    layout: FeedLayout,
    carried: DataFrame | None = None,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history from a change feed of upserts and deletes.

    A delete closes the open version. An upsert closes it and opens a new one, unless the values are
    unchanged. ``carried`` holds the versions that were open before the first of these changes.
    ``touched`` has one row per key and restricts the changes to those keys, from each key's ``SINCE`` date on.

    The ``touched`` join, daily deduplication and per-key windows all share one shuffle by key.
    """
    df = _deduplicate_hot_keys(changes, layout).withColumns(
        {"__date": column(layout.date), "__carried": lit(False)}
    )
    if carried is not None:
        initial_df = carried.select(
            *layout.record(),
            col("start_at").alias("__date"),
            lit(True).alias("__carried"),
        )
        df = df.unionByName(initial_df, allowMissingColumns=True)
    if touched is not None:
        df = df.join(touched, list(layout.keys)).filter(
            col("__carried") | (col("__date") >= col(SINCE))
        )
    daily_df = latest_daily_rows(
        df.repartition(*quote_identifiers(layout.keys)), replace(layout, date="__date")
    )
    events = daily_df.select(
        *layout.record(),
        col("__date").alias("start_at"),
        layout.is_delete().alias("__delete"),
    )
    window = layout.timeline("start_at")
    state = when(~col("__delete"), layout.payload())
    return (
        events.withColumn("__repeat", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("__repeat"))
        .withColumn("end_at", lead("start_at").over(window))
        .filter(~col("__delete"))
        .drop("__delete", "__repeat")
    )


def history_from_snapshots(
    snapshots: DataFrame,
    layout: FeedLayout,
    dates: Sequence[dt.date] | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 history from full snapshots in a single pass instead of one merge per date.

    A version stays open while consecutive snapshots contain the key with unchanged values. Every date counts
    as a snapshot, even if all its rows have null keys; pass the sorted ``dates`` if already known.
    ``carried`` holds the versions that were open before the first of these snapshots.
    """
    dates = distinct_dates(snapshots, layout.date) if dates is None else dates
    daily_df = with_next_date(
        latest_daily_rows(snapshots, layout), layout.date, dates, "__next"
    ).select(*layout.record(), column(layout.date).alias("start_at"), "__next")
    if carried is not None:
        first_date = date_literal(dates[0] if dates else None)
        daily_df = daily_df.union(
            carried.select(*layout.record(), "start_at", first_date)
        )
    window = layout.timeline("start_at")
    is_consecutive = lag("__next").over(window).eqNullSafe(col("start_at"))
    is_unchanged = lag(layout.payload()).over(window).eqNullSafe(layout.payload())
    # Only the first and last rows of each unchanged run are needed: the last provides the end date.
    end_at = when(col("__closes"), col("__next")).otherwise(lead("__next").over(window))
    return (
        daily_df.withColumn("__opens", ~(is_consecutive & is_unchanged))
        .withColumn("__closes", lead("__opens", default=True).over(window))
        .filter(col("__opens") | col("__closes"))
        .withColumn("end_at", end_at)
        .filter("__opens")
        .drop("__next", "__opens", "__closes")
    )


def changes_from_snapshots(snapshots: DataFrame, layout: FeedLayout) -> DataFrame:
    """Diff consecutive snapshots into a change feed with the date, keys, action and changed columns."""
    dates = distinct_dates(snapshots, layout.date)
    window = layout.timeline()
    is_consecutive = lag("__next").over(window) == column(layout.date)
    daily_df = with_next_date(
        latest_daily_rows(snapshots, layout), layout.date, dates, "__next"
    ).withColumns(
        {
            "__before": when(is_consecutive, lag(layout.payload()).over(window)),
            "__vanishes": ~lead(column(layout.date))
            .over(window)
            .eqNullSafe(col("__next")),
        }
    )
    preimage = col("__before")
    diff_cols = concat_ws(
        ",", *(when(~preimage[c].eqNullSafe(column(c)), c) for c in layout.values)
    )

    def build_change(
        date_col: str, action: str, changed_cols: Column | None = None
    ) -> Column:
        return struct(
            column(date_col).alias("date"),
            lit(action).alias("change_action"),
            lit(changed_cols).cast("string").alias("changed_columns"),
        )

    upsert_event = when(preimage.isNull(), build_change(layout.date, INSERTED)).when(
        ~preimage.eqNullSafe(layout.payload()),
        build_change(layout.date, UPDATED, diff_cols),
    )
    delete_event = when(col("__vanishes"), build_change("__next", DELETED))
    return (
        daily_df.withColumn("__change", explode(array(upsert_event, delete_event)))
        .filter(col("__change").isNotNull())
        .select(
            col("__change.date").alias(layout.date),
            *quote_identifiers(layout.keys),
            "__change.change_action",
            "__change.changed_columns",
        )
    )
