"""Daily feed pipeline: extract, land, audit, advance cursors, load bronze, update history and report."""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, unix_seconds, xxhash64

from fundstrata.feed import monitoring, registry
from fundstrata.feed.bronze import load_bronze
from fundstrata.feed.extract import extract_calls, next_cursors
from fundstrata.feed.fetch import Source
from fundstrata.feed.history import update_histories
from fundstrata.feed.stages import StageResult
from fundstrata.functions.dates import utc_day
from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators.frames import union_all
from fundstrata.warehouse import Warehouse

_COUNTS = ["calls", "failed_calls", "files", "bronze_rows", "versions", "open_versions"]


def build_due_calls(endpoints_df: DataFrame, started_at: dt.datetime) -> DataFrame:
    """Build one call per active registry endpoint, with its current settings and cursor.

    Run IDs are derived from the endpoint and the start time, so a run resumed with the same
    ``started_at`` can identify the calls it has already made. Later runs get higher IDs.
    """
    endpoint_hash = pmod(xxhash64(*registry.ENDPOINT_KEY), lit(10**9))
    run_id = unix_seconds(lit(started_at)) * 10**9 + endpoint_hash
    return registry.active_endpoints(endpoints_df).withColumns(
        {"run_id": run_id, "started_at": lit(started_at)}
    )


def run_feed_days(
    warehouse: Warehouse,
    days: Sequence[dt.date],
    calls_df: DataFrame,
    source: Source,
    domains: Collection[str] | None = registry.LOADED_DOMAINS,
) -> list[StageResult]:
    """Execute the calls that start on the given UTC days and load their data into bronze and history.

    Every stage checkpoints its own progress, so rerunning the same days completes an interrupted
    run and is otherwise a no-op. Landed files are loaded even if extraction fails, and the failure
    report is written even if a stage raises. Returns each table's bronze and history results.
    """
    if not warehouse.registry.exists():
        raise FileNotFoundError(
            f"The warehouse at {warehouse.root} has no registry. Run the setup first."
        )
    try:
        try:
            _extract(warehouse, days, calls_df, source)
        finally:
            results = load_bronze(warehouse, domains) + update_histories(
                warehouse, domains
            )
    finally:
        monitoring.publish_alerts(warehouse, days)
    return results


def _extract(
    warehouse: Warehouse, days: Sequence[dt.date], calls_df: DataFrame, source: Source
) -> None:
    extract_calls(
        warehouse, calls_df.filter(utc_day("started_at").isin(list(days))), source
    )
    # Only a table's latest successful call advances its cursor, so rerunning an earlier day cannot rewind it.
    in_current_run = col("next_cursor").isin([int(f"{day:%Y%m%d}") for day in days])
    registry.advance_cursors(
        warehouse.registry,
        next_cursors(warehouse.call_outcomes.read()).filter(in_current_run),
    )


def _select_count_flags(
    df: DataFrame, target_table: Column, **conditions: Column | bool
) -> DataFrame:
    flags = (lit(conditions.get(name, False)).alias(name) for name in _COUNTS)
    return df.select(target_table.alias("target_table"), *flags)


def feed_status(warehouse: Warehouse) -> DataFrame:
    """Return per-stage counts and the cursor for each table populated by exactly one active endpoint."""
    endpoints_df = warehouse.registry.read()
    tables = [
        table
        for table in registry.feed_tables(endpoints_df, domains=None)
        if not table.shared
    ]
    target_table = col("target_table")
    flag_dfs = [
        _select_count_flags(
            warehouse.audit_log.read(),
            target_table,
            calls=True,
            failed_calls=~monitoring.succeeded(),
        ),
        _select_count_flags(
            warehouse.call_outcomes.read(),
            target_table,
            files=col("file_path").isNotNull(),
        ),
    ]
    for table in tables:
        bronze = warehouse.bronze(table.folder)
        history = warehouse.history(table.folder)
        if bronze.exists():
            flag_dfs.append(
                _select_count_flags(bronze.read(), lit(table.name), bronze_rows=True)
            )
        if history.exists():
            is_open = col("end_at").isNull()
            flag_dfs.append(
                _select_count_flags(
                    history.read(),
                    lit(table.name),
                    versions=True,
                    open_versions=is_open,
                )
            )
    totals_df = (
        union_all(flag_dfs)
        .groupBy(target_table)
        .agg(*(count_if(name).alias(name) for name in _COUNTS))
    )
    return (
        registry.active_endpoints(endpoints_df)
        .filter(target_table.isin([table.name for table in tables]))
        .join(totals_df, "target_table", "left")
        .select(
            target_table,
            *(zero_if_null(name).alias(name) for name in _COUNTS),
            registry.CURSOR,
        )
    )
