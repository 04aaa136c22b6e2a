"""Run a pipeline stage across feed tables, isolating failures so one table does not block the others."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from fundstrata.feed.registry import FeedTable
from fundstrata.session import run_concurrently

LOADED = "LOADED"
SKIPPED = "SKIPPED"
FAILED = "FAILED"

log = logging.getLogger(__name__)


class TableSkipped(Exception):
    """Raised by a stage to skip a table. The reason is reported but does not count as a failure."""


class StageResult(NamedTuple):
    """The status of a stage for one table, with the reason if it was skipped or failed."""

    table: FeedTable
    status: str
    reason: str | None = None


def run_stage(
    spark: SparkSession, stage: Callable[[FeedTable], None], tables: Sequence[FeedTable]
) -> list[StageResult]:
    """Run the stage for all tables concurrently and return one result per table."""

    def process_table(table: FeedTable) -> StageResult:
        try:
            stage(table)
        except TableSkipped as reason:
            log.info("Skipped %s: %s", table.folder, reason)
            return StageResult(table, SKIPPED, str(reason))
        except Exception as error:
            log.exception("Failed to load %s", table.folder)
            return StageResult(table, FAILED, f"{type(error).__name__}: {error}")
        return StageResult(table, LOADED)

    return run_concurrently(spark, process_table, tables)


def raise_on_failure(results: Sequence[StageResult]) -> Sequence[StageResult]:
    """Raise if any table failed, otherwise return the results. For callers that cannot tolerate partial failure."""
    failures = [
        f"{result.table.folder}: {result.reason}"
        for result in results
        if result.status == FAILED
    ]
    if failures:
        raise RuntimeError("Some feed tables failed to load.\n" + "\n".join(failures))
    return results
