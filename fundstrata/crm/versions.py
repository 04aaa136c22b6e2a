"""Helpers for reading CRM histories whose ``store`` column marks rows as live or archived."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundstrata.operators.history import current_rows
from fundstrata.operators.latest import latest_per_key

LIVE, ARCHIVE = "live", "archive"
INVESTMENT_ORDER = ["system_modstamp", "extracted_at"]


def filter_by_store(history: DataFrame, store: str) -> DataFrame:
    """Filter to the given store and drop the ``store`` column."""
    return history.filter(col("store") == store).drop("store")


def with_store(live: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """Union a live replica with its optional archive, adding a ``store`` column."""
    labeled_live = live.withColumn("store", lit(LIVE))
    if archive is None:
        return labeled_live
    return labeled_live.unionByName(
        archive.withColumn("store", lit(ARCHIVE)), allowMissingColumns=True
    )


def open_live_rows(history: DataFrame) -> DataFrame:
    """Return all open rows in the live replica. A record with a corrupt history may have several."""
    return current_rows(filter_by_store(history, LIVE))


def current_records(history: DataFrame, key: str) -> DataFrame:
    """Return the open live row with the latest ``start_at`` for each key."""
    return latest_per_key(open_live_rows(history), [key], ["start_at"])


def exclude_stale_rows(history: DataFrame) -> DataFrame:
    """Keep live rows and closed archive rows. Open archive rows are stale."""
    store = col("store")
    return history.filter(
        (store == LIVE) | ((store == ARCHIVE) & col("end_at").isNotNull())
    )


def deduplicate_versions(history: DataFrame, key: str) -> DataFrame:
    """Drop stale rows and deduplicate by key and ``start_at``, preferring live rows over archived rows."""
    return latest_per_key(
        exclude_stale_rows(history), [key, "start_at"], [col("store") == LIVE]
    )


def current_investments(extracts: DataFrame) -> DataFrame:
    """Return the latest extract of each investment's latest change, excluding deleted investments."""
    latest = latest_per_key(extracts, ["investment_id"], INVESTMENT_ORDER)
    return latest.filter(~col("is_deleted"))
