"""Tests for the feed reports against hand-computed results. All file contents are synthetic."""

from tests.support import to_multiset, day, make_timestamp, collect_tuples

ENDPOINT = {
    "source_system": "feed",
    "api_name": "n",
    "endpoint_url": "/x",
    "api_domain": "deals",
    "is_active": True,
}


def test_request_plan(case):
    case.given(
        "endpoint_registry",
        "target_table api_version_used is_incremental last_watermark_value is_active",
        ("deals[eu]", 1, True, 20250101, True),
        ("_stage", 1, True, 0, True),
        ("full", 1, None, 20250101, True),
        (None, 0, True, 20250101, True),
        ("off", 1, True, 1, None),
        **ENDPOINT,
    )
    assert collect_tuples(
        case.run(
            "request_plan",
            "plan_status skip_reason request_url date_param landing_folder",
        )
    ) == [
        (
            "SKIPPED",
            "Missing required fields: target_table, api_version_used",
            None,
            None,
            None,
        ),
        ("READY", None, "https://feed.example/x", None, "deals/_stage"),
        ("READY", None, "https://feed.example/x", 20250101, "deals/deals[eu]"),
        ("READY", None, "https://feed.example/x", None, "deals/full"),
    ]


def test_route_endpoints(case):
    case.given(
        "endpoint_registry",
        "api_domain is_incremental primary_key_columns",
        ("deals", True, " DEAL ID ,,Fund  ID"),
        ("fund_managers", False, "A,A"),
        ("benchmarks", None, "A"),
        ("investors", True, None),
        ("Deals", True, "A"),
        **ENDPOINT,
    )
    assert to_multiset(
        case.run("route_endpoints", "load_group route key_columns key_rules")
    ) == to_multiset(
        [
            (
                "deals",
                "changes",
                "DEAL ID||Fund  ID",
                "deal_id_not_null|_not_null|fund__id_not_null",
            ),
            ("funds", "snapshots", "A|A", None),
            ("others", "bronze_only", "A", None),
            ("others", "bronze_only", None, None),
            (None, "none", "A", None),
        ]
    )


def test_failure_alert(case):
    case.given(
        "feed_audit_log",
        "created_timestamp endpoint_url status",
        *[(make_timestamp(1), None, "FAILED_404")] * 2,
        (make_timestamp(1, 23.99), "", "FAILED_404"),
        (make_timestamp(1, 23.999), "", "SUCCESS"),
        (make_timestamp(2), "/x", "failed"),
        (make_timestamp(2), "/x", " FAILED"),
        (make_timestamp(4), "/x", "SKIPPED_403"),
        api_domain="deals",
    )
    assert to_multiset(case.run("failure_alert")) == to_multiset(
        [(day(1), 2, "TRIGGERED"), (day(2), 0, "OK"), (day(4), 1, "TRIGGERED")]
    )


def test_endpoint_freshness(case):
    refresh_frequencies = [
        ("six", "weekly"),
        ("seven", "weekly"),
        ("one", None),
        ("today", "daily"),
        ("down", "weekly"),
    ]
    case.given(
        "endpoint_registry",
        "target_table refresh_frequency",
        *refresh_frequencies,
        (None, None),
        **ENDPOINT,
    )
    case.given(
        "feed_audit_log",
        "target_table created_timestamp status",
        ("six", make_timestamp(4), "SUCCESS"),
        ("seven", make_timestamp(3, 23.9), "SUCCESS"),
        ("one", make_timestamp(9, 23.9), "SUCCESS"),
        ("one", make_timestamp(10, 1), "FAILED"),
        ("today", make_timestamp(10), "SUCCESS"),
        ("down", make_timestamp(10), "success"),
        (None, make_timestamp(10), "SUCCESS"),
        api_domain="deals",
    )
    assert to_multiset(
        case.run("endpoint_freshness", "target_table last_run days_behind overdue")
    ) == to_multiset(
        [
            ("six", make_timestamp(4), 6, False),
            ("seven", make_timestamp(3, 23.9), 7, True),
            ("one", make_timestamp(10, 1), 1, True),
            ("today", make_timestamp(10), 0, False),
            ("down", make_timestamp(10), None, True),
            (None, None, None, True),
        ]
    )


def test_file_lineage_and_feed_key_audit(case):
    case.given(
        "endpoint_registry",
        "api_name target_table api_domain primary_key_columns",
        ("1", "a", "deals", "ID"),
        ("2", "unloaded", "esg", "ID"),
        ("3", "shared", "deals", "ID"),
        ("4", "shared", "deals", "ID"),
        ("5", "unkeyed", "deals", None),
        **ENDPOINT,
        is_incremental=True,
    )
    case.given(
        "feed_calls",
        "run_id api_domain target_table csv_text",
        (1, "deals", "a", 'ID|V\n1|x\n1|x\n2|"x\ny"\n2|z|spare\n\n|x'),
        (2, "deals", "a", "ID|V\n1|other file"),
        (3, "deals", "a", "ID|V\n"),
        (4, "esg", "unloaded", "ID\n1"),
        started_at=make_timestamp(1, 23.9),
    )
    assert to_multiset(case.run("file_lineage")) == to_multiset(
        [
            ("deals/a/a_1_20250101.csv", day(1), 5, 5, 1),
            ("deals/a/a_2_20250101.csv", day(1), 1, 1, 0),
            ("esg/unloaded/unloaded_4_20250101.csv", day(1), 1, 0, 0),
        ]
    )
    assert to_multiset(case.run("feed_key_audit")) == to_multiset(
        [
            ("a", 6, 1, 2, 1, None),
            ("unloaded", *[None] * 4, "it has no bronze table"),
            ("shared", *[None] * 4, "several active endpoints deliver into it"),
            ("unkeyed", *[None] * 4, "it has no key list or no load mode"),
        ]
    )
