"""Calling endpoints from the executors, with retries and back-off."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fundstrata.feed.registry import date_param, missing_settings_reason

# Tasks carry this module's code with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The retry policy: requests per call, the codes of passing trouble, and the outcomes tried again.
MAX_ATTEMPTS = 3
TRANSIENT_CODES = (429, 500, 502, 503, 504)
RETRIED_OUTCOMES = ("expired", "transient", "timeout")
BACKOFF_OUTCOMES = ("transient", "timeout")

_RESULT_COLUMNS = """
    attempts array<struct<attempt: int, http_status: int, outcome: string, wait_seconds: int,
                          exception_type: string, exception_text: string>>,
    body string"""
_CHARACTERS_PER_BATCH = 32 * 2**20


class Reply(NamedTuple):
    """The answer to one request. One without a status code or an exception type is a timeout."""

    http_status: int | None = None
    body: str | None = None
    exception_type: str | None = None
    exception_text: str | None = None

    def outcome(self) -> str:
        """``ok``, ``expired``, ``transient``, ``refused``, ``timeout`` or ``error``."""
        if self.http_status is None:
            return "timeout" if self.exception_type in (None, "Timeout") else "error"
        if self.http_status in TRANSIENT_CODES:
            return "transient"
        return {200: "ok", 401: "expired"}.get(self.http_status, "refused")


@dataclass(frozen=True)
class Source:
    """Where replies come from.

    Attributes:
        request: Takes a call (its columns, with ``date_param``) and the attempt number from 1. It
            runs on executors. A ``TimeoutError`` counts as a timeout, any other exception fails the call.
        pause: Waits for the back-off between requests; None only reports the pauses.
        concurrency: The most requests in flight at once; None keeps the calls' partitioning.
    """

    request: Callable[[Mapping, int], Reply]
    pause: Callable[[int], None] | None = time.sleep
    concurrency: int | None = 10

    def ask(self, call: Mapping, attempt: int) -> Reply:
        """Make one request. Nothing it raises gets out, so one call never stops the others."""
        try:
            return self.request(call, attempt)
        except TimeoutError:
            return Reply(exception_type="Timeout")
        except Exception as error:
            return Reply(exception_type=type(error).__name__, exception_text=str(error))

    def complete(self, call: Mapping) -> tuple[list[tuple], str | None]:
        """Make requests until one settles the call; return their log and the delivered text."""
        attempts = []
        for attempt in range(1, MAX_ATTEMPTS + 1):
            reply = self.ask(call, attempt)
            outcome = reply.outcome()
            wait = (
                2 ** (attempt - 1)
                if outcome in BACKOFF_OUTCOMES and attempt < MAX_ATTEMPTS
                else 0
            )
            attempts.append((attempt, reply.http_status, outcome, wait, *reply[2:]))
            if outcome not in RETRIED_OUTCOMES:
                return attempts, reply.body if outcome == "ok" else None
            if wait and self.pause:
                self.pause(wait)
        return attempts, None


def _recorded_reply(call: Mapping, attempt: int) -> Reply:
    replies = call["replies"] or []
    recorded = replies[attempt - 1] if attempt <= len(replies) else None
    return Reply(body=call.get("csv_text"), **(recorded or {}))


# Answers each call from its own ``replies`` and ``csv_text`` columns, without network or pauses.
RECORDED_REPLIES = Source(_recorded_reply, pause=None, concurrency=None)


def fetch(
    calls: DataFrame,
    source: Source,
    store: Callable[[Mapping, str], str | None] | None = None,
) -> DataFrame:
    """Make the calls, adding ``skip_reason``, the log of ``attempts`` and the delivered ``body``.

    A call with incomplete settings makes no request. The requests are made when the result is
    computed, so store it rather than computing it twice. If ``store(call, body)`` is given, a body never
    leaves the task that fetched it, and the column holds what that function returns.
    """
    checked = calls.withColumns(
        {"skip_reason": missing_settings_reason(), "date_param": date_param()}
    )
    if source.concurrency:
        checked = checked.repartition(source.concurrency, "run_id")
    added = StructType.fromDDL(_RESULT_COLUMNS)
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added}

    def with_results(batch: pa.RecordBatch, results: list[tuple]) -> pa.RecordBatch:
        for (name, arrow_type), values in zip(
            arrow_types.items(), zip(*results, strict=True), strict=True
        ):
            batch = batch.append_column(name, pa.array(values, arrow_type))
        return batch

    def call_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, characters = [], 0
            for done, call in enumerate(batch.to_pylist(), start=1):
                attempts, body = (
                    ([], None) if call["skip_reason"] else source.complete(call)
                )
                if store and body is not None:
                    body = store(call, body)
                results.append((attempts, body))
                characters += len(body or "")
                if characters >= _CHARACTERS_PER_BATCH or done == len(batch):
                    yield with_results(batch[done - len(results) : done], results)
                    results, characters = [], 0

    return checked.mapInArrow(call_all, StructType([*checked.schema, *added]))


def attempt_log(fetched: DataFrame) -> DataFrame:
    """One row per request made, with its outcome and the pause due before the next."""
    attempts = fetched.select("run_id", "target_table", inline("attempts"))
    return attempts.select(
        "run_id", "attempt", "target_table", "http_status", "outcome", "wait_seconds"
    )
