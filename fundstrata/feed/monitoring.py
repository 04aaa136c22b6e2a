"""Feed health monitoring based on the audit log. Status matching is case-sensitive."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    greatest,
    lit,
    size,
    struct,
    when,
)

from fundstrata.feed.extract import SUCCESS
from fundstrata.feed.registry import ENDPOINT_KEY, active_endpoints
from fundstrata.functions.dates import date_literal, utc_day, utc_midnight
from fundstrata.functions.numbers import zero_if_null
from fundstrata.functions.parsing import parse_day_stamp
from fundstrata.operators.frames import local_frame
from fundstrata.operators.joins import skew_join
from fundstrata.operators.sequences import with_previous
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.warehouse import Warehouse

ALERT_THRESHOLD = 1
DAYS_PER_WEEK = 7


def succeeded() -> Column:
    """Return a predicate matching audit rows of successful calls."""
    return col("status") == SUCCESS


def is_failed_or_skipped() -> Column:
    """Return a predicate matching audit rows of failed or skipped calls."""
    return col("status").startswith("FAILED") | col("status").startswith("SKIPPED")


def last_logged_day(audit_log: DataFrame) -> dt.date | None:
    """Return the UTC date of the latest audit row."""
    return audit_log.agg(utc_day(F.max("created_timestamp"))).first()[0]


def failures_on(audit_log: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Return one row per day, endpoint and failed or skipped status, with the daily count of those rows.

    ``run_id`` is the lexicographic maximum. Each window partition holds only a day's distinct endpoints and statuses.
    """
    created_at = col("created_timestamp")
    day = utc_day("created_timestamp")
    start = date_literal(min(days, default=None))
    end = date_literal(max(days, default=None))
    # The range predicate is redundant with isin(), but lets the scan skip files.
    date_filter = (
        (created_at >= utc_midnight(start))
        & (created_at < utc_midnight(end + 1))
        & day.isin(list(days))
    )
    return (
        audit_log.filter(date_filter & is_failed_or_skipped())
        .groupBy(day.alias("report_day"), "endpoint_url", "status")
        .agg(
            F.max("run_id").alias("run_id"),
            F.max(created_at).alias("created_timestamp"),
        )
        .withColumn(
            "total_failed_count", count("*").over(Window.partitionBy("report_day"))
        )
    )


def _alert_state(threshold: int) -> Column:
    return when(col("total_failed_count") >= threshold, "TRIGGERED").otherwise("OK")


def daily_alerts(audit_log: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Count distinct failed or skipped (endpoint, status) pairs per logged day and derive the alert state."""
    failure = when(is_failed_or_skipped(), struct("endpoint_url", "status"))
    return (
        audit_log.groupBy(utc_day("created_timestamp").alias("alert_day"))
        .agg(count_distinct(failure).alias("total_failed_count"))
        .withColumn("alert_state", _alert_state(threshold))
    )


def publish_alerts(
    warehouse: Warehouse, days: Sequence[dt.date], threshold: int = ALERT_THRESHOLD
) -> None:
    """Write the failure report and alert state for the given days, overwriting existing rows for those days."""
    audit_log = warehouse.audit_log.create(SCHEMAS["feed_audit_log"]).read()
    warehouse.failure_report.replace_slices(days, failures_on(audit_log, days))
    failure_counts = (
        warehouse.failure_report.read(days)
        .groupBy(col("report_day").alias("alert_day"))
        .count()
    )
    daily_totals = (
        local_frame(warehouse.spark, [(day,) for day in set(days)], "alert_day date")
        .join(failure_counts, "alert_day", "left")
        .select("alert_day", zero_if_null("count").alias("total_failed_count"))
    )
    warehouse.alert_state.replace_slices(
        days, daily_totals.withColumn("alert_state", _alert_state(threshold))
    )


def failure_streaks(audit_log: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive run days without a success, with their recovery dates."""
    finished = audit_log.filter(
        (col("target_table") != "") & (succeeded() | is_failed_or_skipped())
    )
    runs = finished.select(
        "target_table", "run_id", "status", utc_day("created_timestamp").alias("day")
    )
    # Gaps and islands: failed days that share the same next successful day belong to one streak.
    latest_first_window = Window.partitionBy("target_table").orderBy(desc("day"))
    failed_days = (
        runs.groupBy("target_table", "day")
        .agg(bool_or(succeeded()).alias("good"))
        .withColumn(
            "recovered_on",
            F.min(when(col("good"), col("day"))).over(latest_first_window),
        )
        .filter(~col("good"))
    )
    return (
        skew_join(runs.filter(~succeeded()), failed_days, ["target_table", "day"])
        .groupBy("target_table", "recovered_on")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            size(collect_set("day")).alias("bad_days"),
            count_distinct("run_id").alias("failed_runs"),
        )
        .select(
            "target_table",
            "first_day",
            "last_day",
            "bad_days",
            "failed_runs",
            "recovered_on",
        )
    )


def check_freshness(
    registry: DataFrame, audit_log: DataFrame, as_of_date: dt.date | None
) -> DataFrame:
    """Return each active endpoint's last run, last success, and whether a refresh is overdue."""
    last_runs = audit_log.groupBy("target_table").agg(
        F.max("created_timestamp").alias("last_run"),
        F.max(when(succeeded(), col("created_timestamp"))).alias("last_success"),
    )
    days_behind = datediff(date_literal(as_of_date), utc_day("last_success"))
    refresh_interval = when(
        col("refresh_frequency") == "weekly", DAYS_PER_WEEK
    ).otherwise(1)
    return (
        active_endpoints(registry)
        .join(last_runs, "target_table", "left")
        .withColumns(
            {
                "days_behind": days_behind,
                "overdue": days_behind.isNull() | (days_behind >= refresh_interval),
            }
        )
        .select(
            *ENDPOINT_KEY,
            "target_table",
            "last_run",
            "last_success",
            "days_behind",
            "overdue"
        )
    )


def cursor_continuity(audit_log: DataFrame) -> DataFrame:
    """Report gaps and overlaps per table by comparing each successful call's cursor with the previous success date.

    A later cursor is a gap: some days' changes were never requested. An earlier cursor is an overlap, which only
    refetches changes. Calls without a cursor are full loads and are not compared.

    ``refetch_from`` is the start of the earliest gap that no later successful call has backfilled.
    """
    successes = audit_log.filter(succeeded() & (col("target_table") != ""))
    # For calls with the same start time, use the earliest cursor. A null cursor (full load) sorts first.
    cursor = F.min(struct(parse_day_stamp("watermark_used").alias("day")))["day"]
    runs = successes.groupBy("target_table", "created_timestamp").agg(
        cursor.alias("cursor")
    )
    gap_days = datediff("cursor", "read_until")
    lagged = with_previous(
        runs,
        ["target_table"],
        "created_timestamp",
        utc_day("created_timestamp"),
        "read_until",
    )
    # Aggregate before the join: one row per (table, previous success date, cursor) and one per (table, cursor).
    transitions = lagged.filter(gap_days.isNotNull()).groupBy(
        "target_table", "read_until", "cursor"
    )
    transitions = transitions.agg(
        count("*").alias("calls"), F.max("created_timestamp").alias("last_call")
    )
    cursors = runs.groupBy("target_table", col("cursor").alias("reach")).agg(
        F.max("created_timestamp").alias("at")
    )
    covered = (col("at") > col("last_call")) & (
        col("reach").isNull() | (col("reach") <= col("read_until"))
    )
    open_gaps = skew_join(
        transitions.filter(gap_days > 0),
        cursors,
        ["target_table"],
        "left_anti",
        condition=covered,
    )

    def count_calls(condition: Column) -> Column:
        return F.sum(when(condition, col("calls")).otherwise(0))

    totals = transitions.groupBy("target_table").agg(
        count_calls(gap_days == 0).alias("seamless_calls"),
        count_calls(gap_days < 0).alias("overlapping_calls"),
        count_calls(gap_days > 0).alias("gapped_calls"),
        F.sum(greatest(gap_days, lit(0)) * col("calls")).alias("days_skipped"),
    )
    first_gaps = open_gaps.groupBy("target_table").agg(
        F.min("read_until").alias("refetch_from")
    )
    return totals.join(first_gaps, "target_table", "left")
