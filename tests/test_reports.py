"""Boundary-case tests for reports. All names, addresses and file contents are synthetic."""

from decimal import Decimal

import pytest

from fundstrata.crm.duplicates import cluster_duplicate_contacts
from fundstrata.crm.timelines import count_integrity_violations
from fundstrata.deals.positions import investor_totals_as_of, find_restatements
from fundstrata.feed.drift import detect_header_changes
from fundstrata.feed.fetch import RECORDED_REPLIES, fetch
from fundstrata.feed.monitoring import cursor_continuity, failure_streaks
from fundstrata.marketing.engagement import (
    attribute_investments,
    classify_mail_eligibility,
)
from tests.support import (
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    collect_tuples,
)


def test_cursor_after_last_success_is_reported_as_gap(spark):
    cursors = {
        1: "",
        2: "20250101",
        3: "20250101",
        8: "20250106",
        9: "junk",
        12: "20250110",
    }
    rows = [
        {"created_timestamp": make_timestamp(n, 23), "watermark_used": cursor}
        for n, cursor in cursors.items()
    ]
    rows.append({"created_timestamp": make_timestamp(6), "status": "FAILED_404"})
    audit_log = create_input_df(
        spark, "feed_audit_log", rows * 2, target_table="t", status="SUCCESS"
    )
    assert collect_tuples(cursor_continuity(audit_log)) == [("t", 1, 1, 2, 4, day(9))]


@pytest.mark.parametrize(
    ("refetch", "still_open"), [("20250103", day(2)), ("20250102", None), ("", None)]
)
def test_cursor_gap_closes_when_covered_by_successful_backfill(
    spark, refetch, still_open
):
    cursors = {1: "", 2: "20250101", 8: "20250106", 9: refetch}
    rows = [
        {"created_timestamp": make_timestamp(n), "watermark_used": cursor}
        for n, cursor in cursors.items()
    ]
    rows.append(
        {
            "created_timestamp": make_timestamp(10),
            "watermark_used": "",
            "status": "FAILED_404",
        }
    )
    audit_log = create_input_df(
        spark, "feed_audit_log", rows, target_table="t", status="SUCCESS"
    )
    assert collect_tuples(
        cursor_continuity(audit_log).select("gapped_calls", "refetch_from")
    ) == [(1, still_open)]


def test_header_change_detection_skips_empty_and_failed_responses(spark):
    payloads = [
        "A|B\n1|2",
        None,
        "\r\n",
        '"A"|B\r\n1',
        "A|X\n",
        "A|B|C\nrefused",
        "A|B|C\n1",
        "C|A\n1",
    ]
    rows = [
        {"run_id": n, "csv_text": text, "replies": [{"http_status": 200}]}
        for n, text in enumerate(payloads)
    ]
    rows[5]["replies"] = [{"http_status": 403}]
    settings = {
        "endpoint_url": "/x",
        "api_domain": "deals",
        "target_table": "t",
        "api_version_used": 1,
    }
    calls = create_input_df(
        spark, "feed_calls", rows, **settings, started_at=make_timestamp(1)
    )
    changes = detect_header_changes(fetch(calls, RECORDED_REPLIES)).drop(
        "target_table", "started_at"
    )
    assert to_multiset(changes) == to_multiset(
        [(6, "C", None, False), (7, None, "B", True)]
    )


def test_failure_streak_spans_days_without_runs_and_ends_on_success(spark):
    runs = [
        (1, "FAILED"),
        (2, "RUNNING"),
        (4, "SKIPPED"),
        (5, "FAILED"),
        (5, "SUCCESS"),
        (6, "FAILED"),
    ]
    rows = [
        {"created_timestamp": make_timestamp(n), "status": status, "run_id": str(n)}
        for n, status in runs
    ]
    streaks = failure_streaks(
        create_input_df(spark, "feed_audit_log", rows * 2, target_table="t")
    )
    assert to_multiset(streaks) == to_multiset(
        [("t", day(1), day(4), 2, 2, day(5)), ("t", day(6), day(6), 1, 1, None)]
    )


def deal_changes(spark, *rows: tuple):
    """Build a deal changes DataFrame from (deal ID, change day, load day, size) tuples. A None size marks a delete."""
    changes = [
        {
            "deal_id": deal_id,
            "snapshot_date": day(change_day),
            "load_dts": make_timestamp(load_day),
            "deal_size_mn": size,
            "change_action": None if size else "Deleted",
        }
        for deal_id, change_day, load_day, size in rows
    ]
    return create_input_df(
        spark, "deal_changes", changes, investor_id="i", fund_id="f", source_file="s"
    )


def test_position_is_effective_from_change_date_until_deleted(spark):
    changes = deal_changes(
        spark,
        ("a", 10, 10, "1.5"),
        ("a", 21, 21, None),
        ("b", 11, 11, "n/a"),
        ("b", 31, 31, "9"),
    )
    totals = investor_totals_as_of(changes, [day(5), day(10), day(20), day(30)]).drop(
        "investor_id", "deals"
    )
    assert to_multiset(totals) == to_multiset(
        [
            (day(10), 1, Decimal("1.5")),
            (day(20), 2, Decimal("1.5")),
            (day(30), 1, Decimal(0)),
        ]
    )


def test_file_loaded_at_midnight_restates_previous_day(spark):
    changes = deal_changes(
        spark,
        ("added", 10, 11, "1"),
        ("removed", 1, 1, "1"),
        ("removed", 9, 11, None),
        ("changed", 1, 1, "1"),
        ("changed", 1, 30, "2"),
        ("superseded", 5, 5, "1"),
        ("superseded", 4, 11, "2"),
        ("next day", 11, 11, "1"),
    )
    differences = find_restatements(changes, day(10)).select("deal_id", "difference")
    assert to_multiset(differences) == to_multiset(
        (name, name) for name in ("added", "removed", "changed")
    )


def test_detects_all_history_integrity_violation_types(spark):
    periods = [(1, 2), (1, 3), (2, 4), (5, None), (6, 6), (6, None)]
    rows = [
        {"start_at": make_timestamp(start), "end_at": end and make_timestamp(end)}
        for start, end in periods
    ]
    rows.append({"start_at": make_timestamp(9), "store": "archive"})
    violations = count_integrity_violations(
        create_input_df(spark, "crm_accounts", rows, account_id="a", store="live"),
        ["account_id"],
    )
    expected = {"same_start": 2, "overlap": 2, "gap": 1, "extra_open": 1, "empty": 1}
    assert dict(collect_tuples(violations.drop("account_id"))) == expected


def test_contacts_cluster_transitively_by_crd_and_email_ignoring_invalid_values(spark):
    contacts = [
        ("a", None, "one@mail.example", 1),
        ("b", "007", " ONE@mail.example", 5),
        ("c", "7", "two@mail.example", 5),
        ("d", "8", "two@mail.example", 1),
        ("x", "7.0", "none", 1),
        ("y", "7.0", "none", 1),
    ]
    rows = [
        {
            "crm_contact_id": i,
            "rep_crd": c,
            "email": e,
            "last_modified_date": make_timestamp(m),
        }
        for i, c, e, m in contacts
    ]
    clusters = cluster_duplicate_contacts(
        create_input_df(spark, "crm_contacts", rows, store="live")
    )
    assert to_multiset(clusters) == to_multiset(
        [*((i, "a", 4, "b") for i in "abcd"), ("x", "x", 1, "x"), ("y", "y", 1, "y")]
    )


def test_attribution_window_includes_30th_prior_day_and_excludes_deposit_date(spark):
    event_times = [
        make_timestamp(9, 23.99),
        make_timestamp(10),
        make_timestamp(39, 23.99),
        make_timestamp(39, 23.99),
        make_timestamp(40),
    ]
    rows = [
        {"record_id": n, "campaign_id": n, "occurred_at": time}
        for n, time in enumerate(event_times)
    ]
    open_event = {
        "object_name": "email_events",
        "event_type": "OPEN",
        "recipient": "a@mail.example",
    }
    attributed = attribute_investments(
        create_input_df(
            spark,
            "crm_investment_extracts",
            [{"deposit_date": day(40)}, {}],
            rep_contact_id="c",
        ),
        create_input_df(
            spark,
            "crm_contacts",
            [{"crm_contact_id": "c", "email": "A@mail.example"}],
            store="live",
        ),
        create_input_df(spark, "marketing_extracts", rows, **open_event),
    )
    assert to_multiset(attributed.select("campaign_id", "touches")) == to_multiset(
        [(3, 3), (None, 0)]
    )


def test_mail_eligibility_uses_latest_subscription_change_unless_opted_out(spark):
    changes = [
        ("a", 1, "UNSUBSCRIBED"),
        ("b", None, "UNSUBSCRIBED"),
        ("b", 1, "SUBSCRIBED"),
        ("c", 2, "UNSUBSCRIBED"),
    ]
    rows = [
        {
            "recipient": f"{m}@",
            "occurred_at": n and make_timestamp(n),
            "event_type": event,
        }
        for m, n, event in changes
    ]
    eligibility = classify_mail_eligibility(
        create_input_df(
            spark,
            "advisor_overall",
            [{"email_address": email} for email in ("a@", " B@", "c@", "junk")],
        ),
        create_input_df(
            spark,
            "crm_contacts",
            [{"email": "A@", "has_opted_out_of_email": True}],
            store="live",
        ),
        create_input_df(
            spark, "marketing_extracts", rows, object_name="email_subscription_change"
        ),
    )
    assert dict(collect_tuples(eligibility.drop("contact_id"))) == {
        "a@": "opted_out",
        "b@": "mailable",
        "c@": "unsubscribed",
    }
