"""Apply, audit and look up fund snapshots. Every delivered date counts as a snapshot, even if it is empty."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    when,
)

from fundstrata.functions.dates import date_literal, utc_day
from fundstrata.operators import upserts
from fundstrata.operators.frames import (
    distinct_dates,
    local_frame,
    with_latest_date,
    with_next_date,
)
from fundstrata.operators.history import FeedLayout, latest_daily_rows
from fundstrata.operators.joins import skew_join
from fundstrata.sources.tables import Table

FUNDS = FeedLayout(
    keys=("fund_id",),
    values=(
        "fund_name",
        "manager_id",
        "strategy",
        "fund_status",
        "fund_size_mn",
        "management_fee_pct",
        "carry_pct",
        "terms_note",
    ),
)


def _filter_pending(snapshots: DataFrame, last_applied: dt.date | None) -> DataFrame:
    date = col("snapshot_date")
    return snapshots.filter(date > last_applied if last_applied else date.isNotNull())


def pending_snapshots(
    snapshots: DataFrame, last_applied: dt.date | None
) -> list[dt.date]:
    """Return the snapshot dates after ``last_applied``, oldest first."""
    return distinct_dates(_filter_pending(snapshots, last_applied), "snapshot_date")


def next_pending_snapshot(
    snapshots: DataFrame, last_applied: dt.date | None
) -> DataFrame:
    """Return the oldest pending snapshot, deduplicated by fund, with the pending snapshot count."""
    pending_dates = pending_snapshots(snapshots, last_applied)
    oldest_df = snapshots.filter(
        col("snapshot_date") == date_literal(min(pending_dates, default=None))
    )
    pending_count = lit(len(pending_dates)).alias("pending_snapshots")
    return latest_daily_rows(oldest_df, FUNDS).select(
        *FUNDS.record(), "snapshot_date", pending_count
    )


def rebuild_history(snapshots: DataFrame, history: Table) -> None:
    """Overwrite the stored history, applying all snapshots in date order, including late-arriving ones."""
    upserts.rebuild_from_snapshots(
        history, snapshots, FUNDS, pending_snapshots(snapshots, None)
    )


def extend_history(snapshots: DataFrame, history: Table) -> None:
    """Incrementally apply pending snapshots to the stored history, matching the result of daily runs.

    Published history is never revised: a row is skipped until the next rebuild if a snapshot with the same
    or a newer date arrived on an earlier day. Missed runs are backfilled in a single pass with the same result.
    """
    pending_df = _filter_pending(snapshots, upserts.last_applied_snapshot(history))
    pending_df = pending_df.withColumn("arrival_day", utc_day("load_dts"))
    on_time: list[tuple[dt.date, dt.date]] = []
    for date, arrival_day in sorted(
        pending_df.groupBy("snapshot_date").agg(F.min("arrival_day")).collect()
    )[::-1]:
        if not on_time or arrival_day <= on_time[0][1]:
            on_time.insert(0, (date, arrival_day))
    deliveries_df = local_frame(
        snapshots.sparkSession, on_time, "snapshot_date date, arrival_day date"
    )
    on_time_df = pending_df.join(
        broadcast(deliveries_df), deliveries_df.columns, "left_semi"
    )
    if on_time or not history.exists():
        upserts.apply_snapshots(
            history, on_time_df, FUNDS, [date for date, _ in on_time]
        )


def audit_snapshots(snapshots: DataFrame) -> DataFrame:
    """Check each snapshot for null, duplicate and conflicting keys, missing funds, volume drops and late arrival."""
    has_key = col("fund_id").isNotNull()
    fund_stats_df = (
        _filter_pending(snapshots, None)
        .groupBy("snapshot_date", *FUNDS.record())
        .agg(count("*").alias("rows"), F.min("load_dts").alias("arrived"))
        .groupBy("snapshot_date", "fund_id")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("variants"),
            F.min("arrived").alias("arrived"),
        )
    )
    in_previous_snapshot = lag("next_date").over(FUNDS.timeline()) == col(
        "snapshot_date"
    )
    snapshot_stats_df = (
        with_next_date(
            fund_stats_df,
            "snapshot_date",
            pending_snapshots(snapshots, None),
            "next_date",
        )
        .withColumn("stayed", in_previous_snapshot)
        .groupBy("snapshot_date")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(when(has_key, 0).otherwise(col("rows"))).alias("null_key_rows"),
            count_if(has_key).alias("funds"),
            count_if(has_key & (col("rows") > 1)).alias("repeated_funds"),
            count_if(has_key & (col("variants") > 1)).alias("conflicting_funds"),
            count_if(has_key & col("stayed")).alias("stayed"),
            F.min("arrived").alias("arrived"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per snapshot date.
    date_desc_window = Window.orderBy(desc("snapshot_date"))
    previous_fund_count = lead("funds", default=0).over(date_desc_window)
    return snapshot_stats_df.withColumns(
        {
            "vanished_funds": previous_fund_count - col("stayed"),
            "shrunk": col("funds") * 2 < previous_fund_count,
            "arrived_late": F.min("arrived").over(date_desc_window) < col("arrived"),
        }
    ).drop("stayed", "arrived")


def join_terms_as_of(
    df: DataFrame, date_col: str, snapshots: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Add ``terms_date``, the latest snapshot date on or before ``date_col``, and the fund's terms on that date.

    Resolving the date first turns the as-of join into an equi-join. There is no fallback to other snapshots.
    """
    dated_df = with_latest_date(
        df, date_col, pending_snapshots(snapshots, None), "terms_date"
    )
    terms_df = latest_daily_rows(snapshots, FUNDS.up_to(*terms)).withColumnRenamed(
        "snapshot_date", "terms_date"
    )
    return skew_join(
        dated_df,
        terms_df.select("fund_id", "terms_date", *terms),
        ["fund_id", "terms_date"],
        "left",
    )
