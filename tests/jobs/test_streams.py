"""Tests for streaming jobs with late data, updates, failures between writes and replayed batches."""

from decimal import Decimal
from pathlib import Path

import pytest

from fundstrata.deals.positions import POSITIONS
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.streaming import changes, rollups
from fundstrata.streaming.batches import write_available_batches
from tests.support import (
    SimulatedJobFailure,
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    stop_before_writing,
    collect_tuples,
)


class Inbox:
    """A Parquet streaming source directory that tests append batches to."""

    def __init__(self, spark, base_dir: Path, table: str, **defaults):
        self._spark = spark
        self._path = str(base_dir / "inbox")
        self._table = table
        self._defaults = defaults

    def add(self, *rows: dict):
        """Append any given rows and return a streaming DataFrame over the whole directory."""
        if rows:
            create_input_df(
                self._spark, self._table, rows, **self._defaults
            ).write.mode("append").parquet(self._path)
        return self._spark.readStream.schema(SCHEMAS[self._table]).parquet(self._path)


@pytest.fixture
def deals(spark, tmp_path) -> Inbox:
    return Inbox(
        spark,
        tmp_path,
        "deal_changes",
        investor_id="i",
        fund_id="f",
        load_dts=make_timestamp(9),
        source_file="s",
    )


def change(deal_id: str | None, snapshot_day: int, status: str | None) -> dict:
    action = "UPDATED" if status else "DELETED"
    return {
        "deal_id": deal_id,
        "snapshot_date": day(snapshot_day),
        "deal_status": status,
        "change_action": action,
    }


def test_already_written_batch_is_skipped_on_replay(deals, warehouse):
    table = warehouse.table("copy")

    def append_then_fail(batch_df, progress):
        table.append(batch_df, progress)
        raise SimulatedJobFailure("stopped on purpose")

    with pytest.raises(Exception, match="on purpose"):
        write_available_batches(deals.add(change("1", 1, "a")), table, append_then_fail)
    write_available_batches(deals.add(change("2", 1, "a")), table, table.append)
    assert to_multiset(table.read().select("deal_id")) == to_multiset([("1",), ("2",)])


def test_late_change_splits_version_and_turns_noop_update_into_new_version(
    deals, warehouse
):
    history = warehouse.history("p")
    initial_stream = deals.add(
        change("1", 1, "a"),
        change("1", 3, "a"),
        change("2", 1, "a"),
        change(None, 1, "a"),
    )
    changes.stream_history(initial_stream, POSITIONS, warehouse, "p")
    with stop_before_writing(history):
        changes.stream_history(
            deals.add(change("1", 2, "b"), change(None, 2, "a")),
            POSITIONS,
            warehouse,
            "p",
        )
    changes.stream_history(deals.add(), POSITIONS, warehouse, "p")
    assert to_multiset(
        history.read().select("deal_id", "deal_status", "start_at", "end_at")
    ) == to_multiset(
        [
            ("1", "a", day(1), day(2)),
            ("1", "b", day(2), day(3)),
            ("1", "a", day(3), None),
            ("2", "a", day(1), None),
        ]
    )
    assert history.progress()["dropped"]["deal_id_not_null"] == 2


def test_stale_change_does_not_overwrite_or_undelete_position(deals, warehouse):
    batches = [
        [change("1", 1, "a"), change("2", 5, "new"), change("3", 1, None)],
        [change("1", 5, None), change("3", 2, "back")],
        [change("1", 4, "stale"), change("2", 4, None)],
    ]
    for batch in batches:
        changes.stream_current_state(deals.add(*batch), POSITIONS, warehouse, "p")
    current_df = changes.read_current_state(POSITIONS, warehouse, "p").select(
        "deal_id", "deal_status", "changed_on"
    )
    assert to_multiset(current_df) == to_multiset(
        [("2", "new", day(5)), ("3", "back", day(2))]
    )


def test_audit_rows_are_deduplicated_across_batches_regardless_of_lateness(
    spark, tmp_path, warehouse
):
    source = Inbox(
        spark,
        tmp_path,
        "feed_audit_log",
        api_domain="deals",
        created_timestamp=make_timestamp(1),
    )
    failed_row = {"status": "FAILED_404"}
    later_row = {"status": "RUNNING", "created_timestamp": make_timestamp(90)}
    rollups.stream_outcome_counts(source.add(failed_row, later_row), warehouse)
    with stop_before_writing(warehouse.table("state/audit_rows")):
        rollups.stream_outcome_counts(
            source.add(failed_row, {"status": "SUCCESS", "error_message": "503"}),
            warehouse,
        )
    rollups.stream_outcome_counts(source.add(failed_row), warehouse)
    assert to_multiset(warehouse.table(rollups.OUTCOME_COUNTS).read()) == to_multiset(
        [
            ("deals", day(1), 2, 1, 1, 0, 1, make_timestamp(1)),
            ("deals", day(90), 1, 0, 0, 0, 0, None),
        ]
    )


def test_fund_capital_reflects_fund_changes_and_deletes_without_double_counting_replays(
    spark, tmp_path, warehouse
):
    source = Inbox(
        spark,
        tmp_path,
        "crm_investment_extracts",
        deposit_date=day(20),
        extracted_at=make_timestamp(9),
    )

    def make_row(
        investment_id: str,
        change_day: int,
        fund: str | None,
        capital: int,
        deleted: bool = False,
    ) -> dict:
        fields = {
            "fund_name": fund,
            "original_capital": Decimal(capital),
            "is_deleted": deleted,
        }
        return {
            "investment_id": investment_id,
            "system_modstamp": make_timestamp(change_day),
            **fields,
        }

    initial_stream = source.add(
        make_row("a", 2, "A", 10), make_row("b", 2, "B", 5), make_row("c", 2, None, 1)
    )
    rollups.stream_fund_capital(initial_stream, warehouse)
    with stop_before_writing(warehouse.table("state/investments")):
        rollups.stream_fund_capital(
            source.add(
                make_row("a", 3, None, 20), make_row("b", 3, "B", 5, deleted=True)
            ),
            warehouse,
        )
    rollups.stream_fund_capital(
        source.add(make_row("a", 1, "A", 99), make_row("b", 1, "B", 99)), warehouse
    )
    assert collect_tuples(warehouse.table(rollups.FUND_CAPITAL).read()) == [
        (None, day(1), 2, Decimal(21), Decimal(0))
    ]


def test_event_updates_retract_clicks_from_leads(spark, tmp_path, warehouse):
    source = Inbox(
        spark,
        tmp_path,
        "marketing_extracts",
        object_name="email_events",
        campaign_id=1,
        synced_at=make_timestamp(9),
    )
    contact_rows = [
        {"crm_contact_id": contact_id, "email": " A@mail.example"}
        for contact_id in ("c2", "c1")
    ]
    contacts_df = create_input_df(spark, "crm_contacts", contact_rows, store="live")

    def make_event(
        record_id: int, update_day: int, mailbox: str, event_type: str = "CLICK"
    ) -> dict:
        fields = {
            "recipient": f"{mailbox}@mail.example",
            "event_type": event_type,
            "occurred_at": make_timestamp(record_id),
        }
        return {
            "record_id": record_id,
            "updated_at": make_timestamp(update_day),
            **fields,
        }

    rollups.stream_click_leads(
        source.add(make_event(1, 2, "a"), make_event(2, 2, "a"), make_event(3, 2, "b")),
        contacts_df,
        warehouse,
    )
    with stop_before_writing(warehouse.table("state/mail_events")):
        rollups.stream_click_leads(
            source.add(make_event(1, 3, "a", "OPEN"), make_event(3, 3, "A")),
            contacts_df,
            warehouse,
        )
    rollups.stream_click_leads(
        source.add(make_event(1, 1, "stale")), contacts_df, warehouse
    )
    assert collect_tuples(warehouse.table(rollups.CLICK_LEADS).read()) == [
        (1, "a@mail.example", 2, make_timestamp(2), make_timestamp(3), "c1")
    ]
