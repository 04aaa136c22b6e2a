"""Feed extraction: execute API calls, land the responses, and record outcomes for auditing and cursor updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    substring,
    try_element_at,
    when,
)

from fundstrata.feed.fetch import Source, fetch
from fundstrata.feed.registry import CURSOR
from fundstrata.functions.dates import day_stamp, utc_day
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.sources.landing import extract_path, make_reply_writer
from fundstrata.sources.tables import Table
from fundstrata.warehouse import Warehouse

SUCCESS = "SUCCESS"

# Exception text in audit messages is truncated to this many characters.
MAX_EXCEPTION_LENGTH = 500


def _status(attempt: Column) -> Column:
    """Derive a call's status from its last attempt."""
    outcome = attempt["outcome"]
    http_status = attempt["http_status"]
    return (
        when(attempt.isNull(), "SKIPPED")
        .when(outcome == "ok", SUCCESS)
        .when(outcome == "timeout", "FAILED_TIMEOUT")
        .when(outcome == "error", "FAILED_EXCEPTION")
        .when(outcome != "refused", "FAILED_RETRIES_EXHAUSTED")
        .when(http_status == 403, "SKIPPED_403")
        .otherwise(format_string("FAILED_%d", http_status))
    )


def _error(attempt: Column) -> Column:
    """Return the error message for an attempt, or null if there was no error."""
    outcome = attempt["outcome"]
    http_status = attempt["http_status"]
    exception_text = substring(
        coalesce(attempt["exception_text"], lit("")), 1, MAX_EXCEPTION_LENGTH
    )
    return (
        when(outcome == "expired", "401 Token Expired")
        .when(
            outcome == "transient", format_string("%d Transient API Error", http_status)
        )
        .when(
            outcome == "timeout",
            format_string("Timeout on attempt %d", attempt["attempt"]),
        )
        .when(
            outcome == "error",
            concat_ws(": ", attempt["exception_type"], exception_text),
        )
        .when(http_status == 403, "403 Forbidden - Access denied")
        .when(outcome == "refused", format_string("%d Unhandled response", http_status))
    )


def status_message(status: Column, error: Column) -> Column:
    """Return ``<status>: <error>``, or an empty string if there is no error."""
    return coalesce(concat(status, lit(": "), error), lit(""))


def with_outcome(fetched: DataFrame) -> DataFrame:
    """Add ``status``, ``error_message`` and ``next_cursor`` columns derived from each call's attempts.

    A call that succeeds after retries keeps its last error, so flaky endpoints are visible in the audit log.
    ``next_cursor`` is the call's UTC start date, and is set only for successful incremental calls.
    """
    last_attempt, previous_attempt = (
        try_element_at("attempts", lit(index)) for index in (-1, -2)
    )
    error = coalesce("skip_reason", _error(last_attempt), _error(previous_attempt))
    should_advance = (col("status") == SUCCESS) & col("is_incremental")
    return fetched.withColumn("status", _status(last_attempt)).withColumns(
        {
            "error_message": status_message(col("status"), error),
            "next_cursor": when(
                should_advance, day_stamp(utc_day("started_at")).cast("int")
            ),
        }
    )


def next_cursors(outcomes: DataFrame) -> DataFrame:
    """Return the next cursor for each table, taken from its latest successful incremental call."""
    with_cursor = outcomes.filter(col("next_cursor").isNotNull())
    return with_cursor.groupBy("target_table").agg(
        F.max("next_cursor").alias("next_cursor")
    )


def audit_rows(outcomes: DataFrame) -> DataFrame:
    """Convert call outcomes to audit log rows. The log stores empty strings instead of nulls."""

    def string_or_empty(value: Column, name: str) -> Column:
        return coalesce(value.cast("string"), lit("")).alias(name)

    return outcomes.select(
        *(
            string_or_empty(col(name), name)
            for name in ("api_domain", "endpoint_url", "target_table")
        ),
        string_or_empty(when(col("status") == SUCCESS, col(CURSOR)), "watermark_used"),
        "status",
        "error_message",
        string_or_empty(col("run_id"), "run_id"),
        col("started_at").alias("created_timestamp"),
    )


def append_audit(audit_log: Table, outcomes: Table) -> None:
    """Append all stored outcomes that are not yet in the audit log, in a single write."""
    logged_version = (
        audit_log.create(SCHEMAS["feed_audit_log"])
        .progress()
        .get("outcomes_version", 0)
    )
    if logged_version < outcomes.version():
        audit_log.append(
            audit_rows(outcomes.read_appended(logged_version)),
            {"outcomes_version": outcomes.version()},
        )


def extract_calls(warehouse: Warehouse, calls: DataFrame, source: Source) -> None:
    """Fetch, land and audit the calls whose ``run_id`` has no stored outcome yet.

    Each response body is fetched and written to its file in the same task, so it is never shuffled.
    Outcomes are persisted first, and audit rows and cursors are derived from them, so rerunning
    after an interruption completes the work without repeating a recorded call.
    """
    outcomes = warehouse.call_outcomes
    if outcomes.exists():
        calls = calls.join(outcomes.read(), "run_id", "left_anti")
    writer = make_reply_writer(warehouse.spark, warehouse.landing)
    landed = fetch(
        calls.withColumn("file_path", extract_path()), source, writer
    ).withColumn("file_path", col("body"))
    config_columns = [
        "endpoint_url",
        "api_domain",
        "target_table",
        "is_incremental",
        CURSOR,
    ]
    call_results = landed.select(
        "run_id", "started_at", *config_columns, "skip_reason", "attempts", "file_path"
    )
    outcomes.append(with_outcome(call_results))
    append_audit(warehouse.audit_log, outcomes)
