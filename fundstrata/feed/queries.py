"""Feed jobs and reports that run on a directory of input tables. Jobs write to a scratch warehouse."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundstrata.feed import (
    audits,
    bronze,
    drift,
    extract,
    history,
    monitoring,
    registry,
    typed,
)
from fundstrata.feed.fetch import RECORDED_REPLIES, attempt_log, fetch
from fundstrata.feed.registry import CURSOR, ENDPOINT_KEY
from fundstrata.feed.stages import StageResult, raise_on_failure
from fundstrata.functions.dates import utc_day
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.sources.landing import land_extracts, list_landed_files
from fundstrata.streaming.replay import arrival_batches
from fundstrata.warehouse import Warehouse


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = read_input(spark, data_dir, "feed_calls")
    return calls.select(
        "run_id", "started_at", "api_domain", "target_table", "csv_text"
    )


def _with_landed_files(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    land_extracts(_read_extracts(spark, data_dir), warehouse.landing).count()
    return warehouse


def _with_bronze_tables(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Sequence[StageResult]]:
    warehouse = _with_landed_files(spark, data_dir)
    warehouse.registry.overwrite(read_input(spark, data_dir, "endpoint_registry"))
    return warehouse, raise_on_failure(bronze.load_bronze(warehouse))


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered request plan, flagging endpoints with missing settings."""
    return registry.plan_requests(read_input(spark, data_dir, "endpoint_registry"))


def route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active endpoint's load group, history mode, key columns and key rules."""
    return registry.assign_routes(read_input(spark, data_dir, "endpoint_registry"))


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded calls under the retry policy and return one row per attempt."""
    calls = read_input(spark, data_dir, "feed_calls").drop("csv_text")
    return attempt_log(fetch(calls, RECORDED_REPLIES))


def endpoint_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, land and audit all recorded calls, and return the audit log."""
    warehouse = Warehouse.scratch(spark)
    extract.extract_calls(
        warehouse, read_input(spark, data_dir, "feed_calls"), RECORDED_REPLIES
    )
    return warehouse.audit_log.read()


def advance_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored cursors for successful incremental calls and return their old and new values."""
    endpoints, calls = read_inputs(spark, data_dir, "endpoint_registry", "feed_calls")
    registry_table = Warehouse.scratch(spark).registry
    registry_table.overwrite(endpoints)
    outcomes = extract.with_outcome(fetch(calls.drop("csv_text"), RECORDED_REPLIES))
    registry.advance_cursors(registry_table, extract.next_cursors(outcomes))
    before = endpoints.select(
        *ENDPOINT_KEY, "target_table", col(CURSOR).alias("watermark_before")
    )
    after = registry_table.read().select(
        *ENDPOINT_KEY, col(CURSOR).alias("watermark_after")
    )
    return before.join(after, ENDPOINT_KEY)


def landing_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every extract that has at least one record, then read back and list the landed files."""
    return list_landed_files(spark, _with_landed_files(spark, data_dir).landing)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all extracts, load them into bronze, and return a summary of each table."""
    return bronze.bronze_summary(*_with_bronze_tables(spark, data_dir))


def feed_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all extracts, build the history of every keyed table, and return all versions."""
    warehouse, _ = _with_bronze_tables(spark, data_dir)
    return history.all_versions(
        warehouse, raise_on_failure(history.update_histories(warehouse))
    )


def bronze_history_stream(
    spark: SparkSession, data_dir: str, late_day: dt.date = dt.date(2025, 6, 26)
) -> DataFrame:
    """Stream incremental endpoints from bronze into their history tables and return the daily key-rule summary.

    Files land in call order, except that those from ``late_day`` land last to simulate late-arriving data.
    """
    warehouse = Warehouse.scratch(spark)
    endpoints = read_input(spark, data_dir, "endpoint_registry")
    warehouse.registry.overwrite(endpoints)
    table_names = [
        table.name
        for table in registry.feed_tables(endpoints)
        if table.keys and table.is_incremental
    ]
    extracts = _read_extracts(spark, data_dir).filter(
        col("target_table").isin(table_names)
    )
    is_late = utc_day("started_at") == late_day
    for batch in [
        *arrival_batches(extracts.filter(~is_late), col("started_at"), runs=2),
        extracts.filter(is_late),
    ]:
        land_extracts(batch, warehouse.landing).count()
        raise_on_failure(bronze.load_bronze(warehouse))
        results = raise_on_failure(history.stream_histories(warehouse))
    return history.key_rule_summary(warehouse, results)


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all extracts and reconcile each file's records with the bronze rows loaded from it."""
    warehouse, _ = _with_bronze_tables(spark, data_dir)
    return audits.audit_landed_files(warehouse)


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all extracts and report how well each endpoint's key columns identify its records."""
    warehouse, _ = _with_bronze_tables(spark, data_dir)
    return audits.audit_keys(warehouse)


def rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all extracts as typed records and return rescued value counts per call."""
    files = read_input(spark, data_dir, "feed_calls").select(
        "run_id", col("csv_text").alias("text")
    )
    records = Warehouse.scratch(spark).table("typed/feed_records")
    records.append(typed.read_typed(files))
    return typed.rescued_value_counts(records.read(), "run_id")


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints that failed or were skipped on the latest day in the audit log."""
    audit_log = read_input(spark, data_dir, "feed_audit_log")
    report_day = monitoring.last_logged_day(audit_log)
    failures = monitoring.failures_on(audit_log, [report_day] if report_day else [])
    return failures.drop("report_day").orderBy("status", "endpoint_url")


def failure_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed-endpoint alert state for each day in the audit log."""
    return monitoring.daily_alerts(read_input(spark, data_dir, "feed_audit_log"))


def endpoint_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's streaks of consecutive run days without a success."""
    return monitoring.failure_streaks(read_input(spark, data_dir, "feed_audit_log"))


def endpoint_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which active endpoints are overdue for a refresh as of the latest day in the audit log."""
    endpoints, audit_log = read_inputs(
        spark, data_dir, "endpoint_registry", "feed_audit_log"
    )
    return monitoring.check_freshness(
        endpoints, audit_log, monitoring.last_logged_day(audit_log)
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracts in which an endpoint added, dropped or reordered columns."""
    return drift.detect_header_changes(
        fetch(read_input(spark, data_dir, "feed_calls"), RECORDED_REPLIES)
    )


def cursor_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cursor gaps and overlaps between each endpoint's consecutive successful calls."""
    return monitoring.cursor_continuity(read_input(spark, data_dir, "feed_audit_log"))
