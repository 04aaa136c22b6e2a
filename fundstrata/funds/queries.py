"""Fund snapshot jobs and reports that read from a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundstrata.functions.dates import utc_day, utc_midnight
from fundstrata.funds import snapshots
from fundstrata.funds.snapshots import FUNDS
from fundstrata.operators.history import changes_from_snapshots
from fundstrata.sources.inputs import read_input
from fundstrata.streaming.replay import growing_table
from fundstrata.warehouse import Warehouse


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the version history of all funds."""
    history = Warehouse.scratch(spark).history("funds")
    snapshots.rebuild_history(read_input(spark, data_dir, "fund_snapshots"), history)
    return history.read()


def snapshot_history_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fund history with daily incremental loads into the stored table, excluding late-arriving rows."""
    history = Warehouse.scratch(spark).history("funds")
    arrival_day = utc_midnight(utc_day("load_dts"))
    for received_df in growing_table(
        read_input(spark, data_dir, "fund_snapshots"), arrival_day
    ):
        snapshots.extend_history(received_df, history)
    return history.read()


def next_snapshot(
    spark: SparkSession, data_dir: str, last_applied: dt.date = dt.date(2025, 5, 5)
) -> DataFrame:
    """Return the earliest snapshot after ``last_applied``, deduplicated, with the pending snapshot count."""
    return snapshots.next_pending_snapshot(
        read_input(spark, data_dir, "fund_snapshots"), last_applied
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    return changes_from_snapshots(read_input(spark, data_dir, "fund_snapshots"), FUNDS)


def snapshot_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each snapshot's data quality issues for review before it closes versions in the history."""
    return snapshots.audit_snapshots(read_input(spark, data_dir, "fund_snapshots"))
