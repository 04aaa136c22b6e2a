"""Incremental upserts and history (SCD type 2) updates that avoid recomputing unchanged data."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundstrata.functions.names import quote_identifiers, column
from fundstrata.operators.history import (
    SINCE,
    FeedLayout,
    history_from_changes,
    history_from_snapshots,
    filter_valid_rows,
)
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import latest_per_key
from fundstrata.operators.quality import ensure_columns
from fundstrata.sources.tables import REMOVED, Table

# Partition expression for history tables, so open versions can be read and replaced independently.
OPEN_VERSIONS = "end_at IS NULL"


def upsert_latest(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    progress: Mapping | None = None,
) -> None:
    """Upsert ``df``, keeping the existing or new row with the highest ``order_by`` per key (SCD type 1).

    A late-arriving older row never replaces a newer one, and the operation is idempotent.
    Existing rows are neither read nor rewritten.
    """
    table.merge(latest_per_key(df, keys, order_by), keys, order_by, progress)


def as_tombstones(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build tombstones that delete these keys when merged, unless the same merge reinserts them."""
    return df.select(*quote_identifiers(keys), lit(True).alias(REMOVED))


def rebuild_from_changes(
    history: Table,
    changelog_df: DataFrame,
    layout: FeedLayout,
    progress: Mapping | None = None,
) -> None:
    """Rebuild a history table from all changes in ``changelog_df``."""
    history.overwrite(
        history_from_changes(changelog_df, layout),
        progress,
        keys=[*layout.keys, "start_at"],
    )


def merge_changes(
    history: Table,
    changelog_df: DataFrame,
    batch_df: DataFrame,
    layout: FeedLayout,
    progress: Mapping | None = None,
) -> None:
    """Merge the new changes in ``batch_df`` into a history table.

    ``changelog_df`` must contain all changes from the batch's earliest date onward, including the batch itself.

    A late-arriving change can split an existing version or make a no-op update significant, so each affected
    key is replayed from the changelog, starting at its own earliest date in the batch. Only versions from
    that point onward are written. The merge is idempotent.
    """
    if not history.exists():
        rebuild_from_changes(history, changelog_df, layout, progress)
        return
    version_keys = [*layout.keys, "start_at"]
    change_date = column(layout.date)
    replay_from = col(SINCE)
    affected_keys_df = (
        filter_valid_rows(batch_df, layout)
        .groupBy(*quote_identifiers(layout.keys))
        .agg(F.min(change_date).alias(SINCE))
    )
    # Filters on this date are implied by the joins, but they prune older rows from the scans and shuffles.
    min_date = batch_df.agg(F.min(change_date)).scalar()
    start, end = col("start_at"), col("end_at")
    candidates_df = history.lookup(
        affected_keys_df, layout.keys, where=end.isNull() | (end >= min_date)
    )
    seed_df = candidates_df.filter(
        (start < replay_from) & (end.isNull() | (end >= replay_from))
    )
    seed_df = ensure_columns(seed_df, layout.values, like=changelog_df)
    versions_df = history_from_changes(
        changelog_df.filter(change_date >= min_date), layout, seed_df, affected_keys_df
    )
    tombstones_df = as_tombstones(
        history.lookup(affected_keys_df, layout.keys).filter(
            (start >= min_date) & (start >= replay_from)
        ),
        version_keys,
    )
    history.merge(
        versions_df.unionByName(tombstones_df, allowMissingColumns=True),
        version_keys,
        progress=progress,
    )


def last_applied_snapshot(history: Table) -> dt.date | None:
    """Return the date of the latest snapshot applied to a history table, if any."""
    last_applied = history.progress().get("applied_snapshot")
    return dt.date.fromisoformat(last_applied) if last_applied else None


def _snapshot_progress(dates: Sequence[dt.date], progress: Mapping | None) -> dict:
    return {
        **(progress or {}),
        "applied_snapshot": dates[-1].isoformat() if dates else None,
    }


def rebuild_from_snapshots(
    history: Table,
    snapshots_df: DataFrame,
    layout: FeedLayout,
    dates: Sequence[dt.date],
    progress: Mapping | None = None,
) -> None:
    """Rebuild a history table from the snapshots for the sorted ``dates``."""
    history.overwrite(
        history_from_snapshots(snapshots_df, layout, dates),
        _snapshot_progress(dates, progress),
    )


def apply_snapshots(
    history: Table,
    snapshots_df: DataFrame,
    layout: FeedLayout,
    dates: Sequence[dt.date],
    progress: Mapping | None = None,
) -> None:
    """Apply snapshots to a history table. ``dates`` must be sorted and newer than the last applied snapshot.

    Only open versions are read and replaced; files containing closed versions are not rewritten.
    """
    last_applied = last_applied_snapshot(history)
    if last_applied is None:
        rebuild_from_snapshots(history, snapshots_df, layout, dates, progress)
    elif dates:
        if dates[0] <= last_applied:
            raise ValueError(
                f"The snapshot of {dates[0]} is not newer than {last_applied}; rebuild instead."
            )
        seed_df = ensure_columns(history.read([True]), layout.values, like=snapshots_df)
        versions_df = history_from_snapshots(snapshots_df, layout, dates, seed_df)
        history.replace_slices([True], versions_df, _snapshot_progress(dates, progress))
