"""Tests for feed extraction, audit logging and the endpoint registry. Responses and the access token are fake."""

import io
from urllib.error import HTTPError, URLError

import pytest

from fundstrata.feed import extract, monitoring, registry
from fundstrata.feed.fetch import RECORDED_REPLIES, Reply, Source, fetch
from fundstrata.feed.web import web_source
from tests.support import (
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    stop_before_writing,
    collect_tuples,
)

ENDPOINT = {
    "source_system": "feed",
    "api_name": "Deals",
    "endpoint_url": "/deals",
    "api_domain": "deals",
    "target_table": "t",
    "api_version_used": 1,
    "is_incremental": True,
    "last_watermark_value": 20250101,
}


def calls(spark, *rows: dict):
    rows_with_ids = [{"run_id": n, **row} for n, row in enumerate(rows)]
    return create_input_df(
        spark,
        "feed_calls",
        rows_with_ids,
        **ENDPOINT,
        started_at=make_timestamp(2, 23),
        csv_text="A\n1",
    )


def replies_with_status(*codes: int | None) -> dict:
    return {"replies": [{"http_status": code} for code in codes]}


def test_responses_determine_status_error_message_and_cursor(spark):
    exception_call = {
        "replies": [{"exception_type": "OSError", "exception_text": "é" * 600}]
    }
    missing_fields_call = {"endpoint_url": "", "api_version_used": 0}
    cases = [
        (replies_with_status(200), "SUCCESS", None, 20250102),
        (replies_with_status(200) | {"is_incremental": None}, "SUCCESS", None, None),
        (
            replies_with_status(401, 503, 200),
            "SUCCESS",
            "503 Transient API Error",
            20250102,
        ),
        (
            replies_with_status(401, 401, 401, 200),
            "FAILED_RETRIES_EXHAUSTED",
            "401 Token Expired",
            None,
        ),
        (
            replies_with_status(403, 200),
            "SKIPPED_403",
            "403 Forbidden - Access denied",
            None,
        ),
        (replies_with_status(429, 404), "FAILED_404", "404 Unhandled response", None),
        (replies_with_status(500, 500), "FAILED_TIMEOUT", "Timeout on attempt 3", None),
        ({"replies": [None]}, "FAILED_TIMEOUT", "Timeout on attempt 3", None),
        (exception_call, "FAILED_EXCEPTION", "OSError: " + "é" * 500, None),
        (
            missing_fields_call,
            "SKIPPED",
            "Missing required fields: endpoint_url, api_version_used",
            None,
        ),
    ]
    outcomes_df = extract.with_outcome(
        fetch(calls(spark, *(case[0] for case in cases)), RECORDED_REPLIES)
    )
    expected = [
        (status, f"{status}: {error}" if error else "", cursor)
        for _, status, error, cursor in cases
    ]
    assert (
        collect_tuples(
            outcomes_df.orderBy("run_id").select(
                "status", "error_message", "next_cursor"
            )
        )
        == expected
    )


def test_backoff_is_exponential_but_expired_token_retries_immediately():
    for codes, expected in [((503, None, 503), [1, 2]), ((401, 429, 200), [2])]:
        delays = []
        Source(
            lambda call, attempt: Reply(call["codes"][attempt - 1]), delays.append
        ).complete({"codes": codes})
        assert delays == expected


def test_interrupted_or_rerun_extraction_sends_and_audits_each_call_once(
    spark, warehouse, tmp_path
):
    request_log = tmp_path / "requests.log"

    def fake_request(call, _attempt):
        with request_log.open("a") as log:
            log.write(f"{call['run_id']}\n")
        if call["run_id"] == 1:
            raise ConnectionError("no route")
        return Reply(200, f"SINCE\n{call['date_param']}")

    source = Source(fake_request, concurrency=2)
    calls_df = calls(spark, {}, {}, {"target_table": None})
    with stop_before_writing(warehouse.audit_log):
        extract.extract_calls(warehouse, calls_df, source)
    extract.extract_calls(warehouse, calls_df, source)
    extract.extract_calls(warehouse, calls_df, source)
    assert sorted(request_log.read_text().split()) == ["0", "1"]
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == ["SINCE\n20250101"]
    assert to_multiset(
        warehouse.audit_log.read().select("run_id", "watermark_used", "error_message")
    ) == to_multiset(
        [
            ("0", "20250101", ""),
            ("1", "", "FAILED_EXCEPTION: ConnectionError: no route"),
            ("2", "", "SKIPPED: Missing required fields: target_table"),
        ]
    )


def test_web_source_sends_cursor_version_and_token_and_maps_errors():
    ok_response = io.BytesIO("A\nü".encode())
    ok_response.status = 200
    responses = [
        HTTPError("", 401, "", None, None),
        URLError(TimeoutError()),
        ok_response,
    ]
    sent_requests = []

    def fake_send(request, timeout):
        sent_requests.append(request)
        response = responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    source = web_source(
        "https://feed.example", lambda: f"token-{len(sent_requests)}", fake_send
    )
    replies = [
        source.ask(ENDPOINT | {"date_param": 20250101}, attempt)
        for attempt in (1, 2, 3)
    ]
    assert [reply.outcome() for reply in replies] == ["expired", "timeout", "ok"]
    assert [reply.body for reply in replies] == [None, None, "A\nü"]
    assert sent_requests[2].full_url == "https://feed.example/deals?date=20250101"
    assert dict(sent_requests[2].header_items()) == {
        "Accept": "text/csv",
        "Api-version": "1",
        "Authorization": "Bearer token-2",
    }


def test_endpoint_upsert_preserves_cursors_and_undeclared_rows(spark, warehouse):
    def upsert_endpoints(*rows: dict) -> None:
        registry.declare_endpoints(
            warehouse.registry,
            create_input_df(spark, "endpoint_registry", rows, **ENDPOINT),
        )

    upsert_endpoints(
        {"api_name": "kept"},
        {"api_name": "read"},
        {"api_name": "unread", "last_watermark_value": None},
    )
    updates = [
        {"api_name": name, "target_table": None, registry.CURSOR: 5}
        for name in ("read", "unread", "new")
    ]
    upsert_endpoints(*updates)
    upsert_endpoints(*updates)
    with pytest.raises(ValueError, match="more than once"):
        upsert_endpoints({"target_table": "a"}, {"target_table": "b"})
    assert to_multiset(
        warehouse.registry.read().select("api_name", "target_table", registry.CURSOR)
    ) == to_multiset(
        [
            ("kept", "t", 20250101),
            ("read", None, 20250101),
            ("unread", None, None),
            ("new", None, 5),
        ]
    )


def test_failure_report_counts_groups_and_compares_run_ids_as_strings(spark):
    rows = [
        {"run_id": "9", "created_timestamp": make_timestamp(2)},
        {"run_id": "10", "created_timestamp": make_timestamp(2, 23)},
        {"run_id": "99", "created_timestamp": make_timestamp(3)},
        {"run_id": "98", "created_timestamp": make_timestamp(2), "status": "failed"},
    ]
    audit_log_df = create_input_df(
        spark, "feed_audit_log", rows, endpoint_url="/deals", status="FAILED_404"
    )
    report_df = monitoring.failures_on(audit_log_df, [day(2)])
    assert collect_tuples(report_df) == [
        (day(2), "/deals", "FAILED_404", "9", make_timestamp(2, 23), 1)
    ]
