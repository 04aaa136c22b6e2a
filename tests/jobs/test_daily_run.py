"""Tests for bronze ingestion, feed history tables and the daily run. All file contents are synthetic."""

from pathlib import Path

import pytest

from fundstrata.feed.bronze import load_bronze
from fundstrata.feed.fetch import RECORDED_REPLIES, Reply, Source
from fundstrata.feed.history import key_rule_summary, stream_histories, update_histories
from fundstrata.feed.refresh import refresh_endpoint
from fundstrata.feed.registry import declare_endpoints
from fundstrata.feed.stages import raise_on_failure
from fundstrata.plans.daily import build_due_calls, feed_status, run_feed_days
from tests.support import (
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    stop_before_writing,
    collect_tuples,
)

SETTINGS = {
    "endpoint_url": "/x",
    "api_domain": "deals",
    "api_version_used": 1,
    "is_incremental": True,
}


def register_endpoints(warehouse, **tables: dict) -> None:
    rows = [
        {"api_name": name, "target_table": name, **overrides}
        for name, overrides in tables.items()
    ]
    defaults = SETTINGS | {
        "source_system": "feed",
        "primary_key_columns": "ID",
        "is_active": True,
    }
    declare_endpoints(
        warehouse.registry,
        create_input_df(warehouse.spark, "endpoint_registry", rows, **defaults),
    )


def land_file(warehouse, path: str, text: str) -> None:
    file = Path(warehouse.landing, path)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)


def statuses(results) -> dict[str, str]:
    return {result.table.name: result.status for result in results}


def test_bronze_evolves_schema_and_loads_each_file_once(warehouse):
    register_endpoints(
        warehouse,
        a={},
        empty={},
        off={"is_active": False},
        other={"api_domain": "funds"},
    )
    bronze = warehouse.bronze("deals/a")
    land_file(warehouse, "deals/a/a_1_20250101.csv", "ID|SIZE ($.MN)\n1|10|spare")
    land_file(warehouse, "funds/other/other_1_20250101.csv", "ID\n1")
    assert statuses(load_bronze(warehouse, ["deals"])) == {
        "a": "LOADED",
        "empty": "SKIPPED",
    }

    land_file(warehouse, "deals/a/undated.csv", "text|ID|id\nnew|2|lower")
    with stop_before_writing(bronze):
        raise_on_failure(load_bronze(warehouse))
    assert warehouse.bronze("funds/other").read().count() == 1
    load_bronze(warehouse, ["deals"])
    load_bronze(warehouse, ["deals"])
    loaded_df = bronze.read().filter(
        "load_dts IS NOT NULL AND _source_file LIKE '%/deals/a/%.csv'"
    )
    assert to_multiset(
        loaded_df.select(
            "ID", "`SIZE ($.MN)`", "text", "id_", "_rescued_data", "snapshot_date"
        )
    ) == to_multiset(
        [
            ("1", "10", None, None, '{"_c2":"spare"}', day(1)),
            ("2", None, "new", "lower", None, None),
        ]
    )


def test_bronze_loads_csv_with_any_name_or_case_and_logs_skipped_files(
    warehouse, caplog
):
    register_endpoints(warehouse, **{"deals[eu]": {}})
    land_file(warehouse, "deals/deals[eu]/JULY_20250101.CSV", "ID|path\n1|x")
    land_file(warehouse, "deals/deals[eu]/notes.txt", "ID\n2")
    raise_on_failure(load_bronze(warehouse))
    bronze = warehouse.bronze("deals/deals[eu]")
    assert collect_tuples(bronze.read().select("ID", "path", "snapshot_date")) == [
        ("1", "x", day(1))
    ]
    assert bronze.progress()["passed_over"] == 1 and "notes.txt" in caplog.text


@pytest.mark.parametrize("second_job", [stream_histories, update_histories])
def test_bronze_streams_into_history_and_counts_each_record_once(warehouse, second_job):
    register_endpoints(
        warehouse,
        a={"primary_key_columns": "ID, Sub Key"},
        absent={},
        full={"is_incremental": False},
    )
    land_file(warehouse, "deals/a/a_1_20250101.csv", "ID|Sub Key|V\n1| |a\n|x|a\n||a")
    land_file(warehouse, "deals/a/a_3_20250103.csv", "ID|Sub Key|V\n1| |a")
    load_bronze(warehouse)
    assert statuses(stream_histories(warehouse)) == {"a": "LOADED", "absent": "SKIPPED"}
    land_file(warehouse, "deals/a/a_2_20250102.csv", "ID|Sub Key|V|NEW\n1| |a|n\n2")
    load_bronze(warehouse)
    with stop_before_writing(warehouse.history("deals/a")):
        raise_on_failure(second_job(warehouse))
    raise_on_failure(second_job(warehouse))
    summary_df = key_rule_summary(
        warehouse, raise_on_failure(stream_histories(warehouse))
    )
    assert to_multiset(
        summary_df.filter("rule_name = 'sub_key_not_null'").drop(
            "target_table", "rule_name"
        )
    ) == to_multiset(
        [(day(1), 1, 2, 1, 1, 0), (day(2), 1, 1, 1, 1, 1), (day(3), 0, 0, 1, 1, 1)]
    )
    versions_df = warehouse.history("deals/a").read().select("NEW", "start_at")
    assert to_multiset(versions_df) == to_multiset(
        [(None, day(1)), ("n", day(2)), (None, day(3))]
    )


def test_refresh_drops_data_from_deleted_files_and_preserves_other_endpoints(warehouse):
    register_endpoints(warehouse, a={}, b={}, never={})
    for name in "ab":
        for day_number, text in enumerate(
            ["ID|V\n1|x", "ID|V|BAD\n1|y|z\n|y|z", "ID|V\n1|x"], start=1
        ):
            land_file(warehouse, f"deals/{name}/{name}_2025010{day_number}.csv", text)
    raise_on_failure(load_bronze(warehouse) + update_histories(warehouse))
    for name in "ab":
        Path(warehouse.landing, f"deals/{name}/{name}_20250102.csv").unlink()
    history = warehouse.history("deals/a")
    with stop_before_writing(history):
        raise_on_failure(refresh_endpoint(warehouse, "a"))
    assert history.read().count() == 3
    assert statuses(
        refresh_endpoint(warehouse, "a") + refresh_endpoint(warehouse, "never")
    ) == {
        "a": "LOADED",
        "never": "SKIPPED",
    }
    land_file(warehouse, "deals/a/a_20250104.csv", "ID|V\n2|x")
    raise_on_failure(load_bronze(warehouse) + stream_histories(warehouse))
    assert to_multiset(history.read()) == to_multiset(
        [("1", "x", day(1), None), ("2", "x", day(4), None)]
    )
    assert [warehouse.bronze(f"deals/{name}").read().count() for name in "ab"] == [3, 4]
    assert warehouse.key_rules("deals/a").read().filter("dropped_rows > 0").isEmpty()

    for file in Path(warehouse.landing, "deals/a").iterdir():
        file.unlink()
    raise_on_failure(
        refresh_endpoint(warehouse, "a")
        + load_bronze(warehouse)
        + update_histories(warehouse)
    )
    assert history.read().isEmpty() and warehouse.bronze("deals/a").read().isEmpty()


def test_histories_merge_late_files_and_new_columns_and_skip_tables_missing_key_columns(
    warehouse,
):
    register_endpoints(
        warehouse,
        changes={},
        full={"is_incremental": False},
        keyless={"primary_key_columns": "X"},
        absent={},
    )

    def run_pipeline() -> dict[str, str]:
        raise_on_failure(load_bronze(warehouse))
        return statuses(raise_on_failure(update_histories(warehouse)))

    for name in ("changes", "full", "keyless"):
        land_file(
            warehouse, f"deals/{name}/{name}_1_20250101.csv", "ID|V\n1|a\n2|a\n|no key"
        )
        land_file(warehouse, f"deals/{name}/{name}_3_20250103.csv", "ID|V\n1|a")
    assert run_pipeline() == {
        "changes": "LOADED",
        "full": "LOADED",
        "keyless": "SKIPPED",
        "absent": "SKIPPED",
    }
    land_file(
        warehouse,
        "deals/changes/changes_2_20250102.csv",
        "ACTION|ID|V|W\n|1|a|w\ndeleted|2||",
    )
    land_file(warehouse, "deals/full/full_2_20250102.csv", "ID|V|W\n1|a|w")
    run_pipeline()
    histories = [warehouse.history("deals/changes"), warehouse.history("deals/full")]
    table_versions = [history.version() for history in histories]
    run_pipeline()
    assert [history.version() for history in histories] == table_versions
    expected = [
        ("1", None, day(1), day(2)),
        ("1", "w", day(2), day(3)),
        ("1", None, day(3), None),
        ("2", None, day(1), day(2)),
    ]
    for history in histories:
        assert set(history.read().columns) == {"ID", "V", "W", "start_at", "end_at"}
        assert to_multiset(
            history.read().select("ID", "W", "start_at", "end_at")
        ) == to_multiset(expected)


def test_primary_key_change_rebuilds_history(warehouse):
    land_file(warehouse, "deals/a/a_1_20250101.csv", "ID|V\n1|a\n1|b")
    for key_columns, expected_count in [("ID", 1), ("ID, V", 2)]:
        register_endpoints(warehouse, a={"primary_key_columns": key_columns})
        raise_on_failure(load_bronze(warehouse) + update_histories(warehouse))
        assert warehouse.history("deals/a").read().count() == expected_count


def test_daily_run_resumes_after_failure_at_any_stage_and_is_idempotent(
    spark, warehouse
):
    register_endpoints(
        warehouse, a={}, down={"endpoint_url": "/down", "last_watermark_value": 7}
    )
    rows = [
        {"run_id": 1, "started_at": make_timestamp(1), "csv_text": "ID|V\n1|a\n2|a"},
        {"run_id": 2, "started_at": make_timestamp(2), "csv_text": "ID|V\n1|b"},
        {
            "run_id": 3,
            "started_at": make_timestamp(2),
            "target_table": "down",
            "replies": [],
            "csv_text": "ID\n1",
        },
    ]
    calls_df = create_input_df(
        spark,
        "feed_calls",
        rows,
        **SETTINGS,
        target_table="a",
        replies=[{"http_status": 200}],
    )

    def run_day(day_number: int) -> None:
        raise_on_failure(
            run_feed_days(warehouse, [day(day_number)], calls_df, RECORDED_REPLIES)
        )

    with stop_before_writing(warehouse.call_outcomes):
        run_day(1)
    assert warehouse.bronze("deals/a").read().count() == 2
    assert collect_tuples(warehouse.alert_state.read()) == [(day(1), 0, "OK")]
    with stop_before_writing(warehouse.registry):
        run_day(1)
    with stop_before_writing(warehouse.history("deals/a")):
        run_day(2)
    run_day(2)
    run_day(1)
    assert to_multiset(feed_status(warehouse)) == to_multiset(
        [("a", 2, 0, 2, 3, 3, 2, 20250102), ("down", 1, 1, 0, 0, 0, 0, 7)]
    )
    assert to_multiset(warehouse.alert_state.read()) == to_multiset(
        [(day(1), 0, "OK"), (day(2), 1, "TRIGGERED")]
    )
    assert collect_tuples(
        warehouse.failure_report.read().select("report_day", "status")
    ) == [(day(2), "FAILED_TIMEOUT")]


def test_live_run_sends_watermark_from_previous_run(warehouse):
    register_endpoints(warehouse, a={})
    source = Source(
        lambda call, _attempt: Reply(200, f"ID|SINCE\n1|{call['date_param']}"),
        concurrency=1,
    )
    for day_number in (1, 2):
        calls_df = build_due_calls(
            warehouse.registry.read(), make_timestamp(day_number, 6)
        )
        raise_on_failure(run_feed_days(warehouse, [day(day_number)], calls_df, source))
    history_df = warehouse.history("deals/a").read()
    assert to_multiset(history_df) == to_multiset(
        [("1", "None", day(1), day(2)), ("1", "20250101", day(2), None)]
    )
