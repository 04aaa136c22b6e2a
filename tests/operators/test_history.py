"""Tests for SCD Type 2 history against a sequential replay in pure Python."""

import random
import re
from unittest.mock import patch

import pytest

from fundstrata.operators import upserts
from fundstrata.operators.frames import local_frame
from fundstrata.operators.history import (
    FeedLayout,
    changes_from_snapshots,
    history_from_changes,
    history_from_snapshots,
    history_union,
)
from tests.support import to_multiset, day, get_executed_plan

SCHEMA = "`DEAL ID` int, `SIZE (MN.)` string, note string, action string, snapshot_date date, arrived int"
VALUES = ("SIZE (MN.)", "note")
CHANGE_FEED_LAYOUT = FeedLayout(
    keys=("DEAL ID",), values=VALUES, action="action", arrival=("arrived",)
)
SNAPSHOT_FEED_LAYOUT = FeedLayout(
    keys=("DEAL ID",), values=VALUES, arrival=("arrived",)
)


def generate_random_feed(seed: int) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = [None, *range(60)]
    dates = [None, *map(day, range(1, 9))]
    actions = ["INSERTED", "UPDATED", "Deleted", " DELETED", None]
    return [
        (
            choice(keys),
            choice(["a", "a", "A", None]),
            choice(["", "", "", None]),
            choice(actions),
            choice(dates),
            choice(range(3)),
        )
        for _ in range(700)
    ]


def replay_feed(feed: list[tuple], snapshots: bool) -> list[tuple]:
    def is_delete(row: tuple) -> bool:
        return not snapshots and (row[3] or "").upper() == "DELETED"

    def get_precedence(row: tuple) -> tuple:
        return (
            row[5],
            is_delete(row),
            [(value is not None, value or "") for value in row[1:3]],
        )

    closed_versions, open_versions = [], {}
    for date in sorted({row[4] for row in feed} - {None}):
        daily_rows = sorted(
            (row for row in feed if row[4] == date and row[0] is not None),
            key=get_precedence,
        )
        states = dict.fromkeys(open_versions if snapshots else [])
        states |= {row[0]: None if is_delete(row) else row[1:3] for row in daily_rows}
        for key, values in states.items():
            if key in open_versions and open_versions[key][:2] != values:
                closed_versions.append((key, *open_versions.pop(key), date))
            if values:
                open_versions.setdefault(key, (*values, date))
    return closed_versions + [
        (key, *version, None) for key, version in open_versions.items()
    ]


def test_changes_open_extend_close_and_reopen_versions(spark):
    events = [
        (1, "a", "INSERTED", 1),
        (1, "b", "UPDATED", 2),
        (1, None, "deleted", 3),
        (2, "a", None, 1),
        (2, "a", "UPDATED", 2),
        (3, None, "DELETED", 1),
        (4, "a", "INSERTED", 1),
        (4, "a", "DELETED", 2),
        (4, "a", "INSERTED", 4),
        (5, None, "INSERTED", 1),
    ]
    feed_df = local_frame(
        spark,
        [(key, v, None, action, day(d), 0) for key, v, action, d in events],
        SCHEMA,
    )
    expected = [
        (1, "a", 1, 2),
        (1, "b", 2, 3),
        (2, "a", 1, None),
        (4, "a", 1, 2),
        (4, "a", 4, None),
        (5, None, 1, None),
    ]
    history_df = history_from_changes(feed_df, CHANGE_FEED_LAYOUT).drop("note")
    assert to_multiset(history_df) == to_multiset(
        (key, v, day(start), end and day(end)) for key, v, start, end in expected
    )


def test_snapshot_with_only_null_keys_closes_all_versions(spark):
    rows = [(key, "a", None, None, day(d), 0) for key, d in [(1, 1), (None, 2), (1, 3)]]
    snapshots = local_frame(spark, rows, SCHEMA)
    history_df = history_from_snapshots(snapshots, SNAPSHOT_FEED_LAYOUT)
    assert to_multiset(history_df.select("start_at", "end_at")) == to_multiset(
        [(day(1), day(2)), (day(3), None)]
    )
    changes_df = changes_from_snapshots(snapshots, SNAPSHOT_FEED_LAYOUT).select(
        "snapshot_date", "change_action"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(day(1), "INSERTED"), (day(2), "DELETED"), (day(3), "INSERTED")]
    )


def test_supports_feed_without_value_columns(spark):
    feed_df = local_frame(
        spark, [(1, day(1)), (1, day(2))], "id int, snapshot_date date"
    )
    layout = FeedLayout(keys=("id",), values=(), arrival=())
    for build_history in (history_from_changes, history_from_snapshots):
        assert to_multiset(build_history(feed_df, layout)) == to_multiset(
            [(1, day(1), None)]
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_full_rebuild_matches_reference_replay(spark, seed):
    feed = generate_random_feed(seed)
    feed_df = local_frame(spark, feed, SCHEMA)
    assert to_multiset(
        history_from_changes(feed_df, CHANGE_FEED_LAYOUT)
    ) == to_multiset(replay_feed(feed, snapshots=False))
    assert to_multiset(
        history_from_snapshots(feed_df, SNAPSHOT_FEED_LAYOUT)
    ) == to_multiset(replay_feed(feed, snapshots=True))


def test_merging_out_of_order_changes_matches_full_rebuild(spark, warehouse):
    feed = generate_random_feed(3)
    history = warehouse.history("deals")
    rng = random.Random(4)
    feed.sort(key=lambda row: (row[4] or day(4)).toordinal() + rng.choice([0, 0, 3]))
    for start, end in [(0, 250), (250, 500), (500, 700), (500, 700)]:
        log_df = local_frame(spark, feed[:end], SCHEMA)
        batch_df = local_frame(spark, feed[start:end], SCHEMA)
        upserts.merge_changes(history, log_df, batch_df, CHANGE_FEED_LAYOUT)
        assert to_multiset(history.read()) == to_multiset(
            replay_feed(feed[:end], snapshots=False)
        )


def test_late_change_rewrites_only_later_versions_of_affected_key(spark, warehouse):
    feed = [
        (key, str(day_number), None, None, day(day_number), 0)
        for key in range(100)
        for day_number in range(2, 22, 2)
    ]
    new_rows = [
        (0, "late", None, None, day(17), 0),
        (1, "on time", None, None, day(21), 0),
    ]
    history = warehouse.history("deals")
    upserts.rebuild_from_changes(
        history, local_frame(spark, feed, SCHEMA), CHANGE_FEED_LAYOUT
    )
    upserts.merge_changes(
        history,
        local_frame(spark, feed + new_rows, SCHEMA),
        local_frame(spark, new_rows, SCHEMA),
        CHANGE_FEED_LAYOUT,
    )
    # Key 0 gets four versions from day 16 onward and two tombstones; key 1 gets one closed and one open version.
    assert (history.read().count(), spark.read.parquet(history.path).count()) == (
        1_002,
        1_008,
    )


def count_shuffles_with_column(column: str, df, capsys) -> int:
    """Execute the DataFrame and count the shuffles in its final plan that include the column."""
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    exchange_ids = re.findall(
        r" Exchange \((\d+)\)", plan.split("== Initial Plan ==")[0]
    )
    return sum(
        f"{column}#" in re.search(rf"\({node_id}\) Exchange\n.*", plan)[0]
        for node_id in exchange_ids
    )


def test_change_values_are_shuffled_once(
    spark, warehouse, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed = generate_random_feed(6)
    history = warehouse.history("deals")
    merge_inputs = []
    log_df, initial_df, batch_df = (
        local_frame(spark, rows, SCHEMA) for rows in (feed, feed[:400], feed[400:])
    )
    assert (
        count_shuffles_with_column(
            "note", history_from_changes(log_df, CHANGE_FEED_LAYOUT), capsys
        )
        == 1
    )
    upserts.rebuild_from_changes(history, initial_df, CHANGE_FEED_LAYOUT)
    monkeypatch.setattr(history, "merge", lambda df, *_, **__: merge_inputs.append(df))
    upserts.merge_changes(history, log_df, batch_df, CHANGE_FEED_LAYOUT)
    # The second shuffle is for the lookup of stored versions.
    assert count_shuffles_with_column("note", merge_inputs[0], capsys) == 2


def test_hot_key_is_reduced_before_shuffle(spark):
    feed = generate_random_feed(7) + [
        (0, *row[1:]) for seed in range(20) for row in generate_random_feed(seed)
    ]
    history_df = history_from_changes(
        local_frame(spark, feed, SCHEMA), CHANGE_FEED_LAYOUT
    )
    assert to_multiset(history_df) == to_multiset(replay_feed(feed, snapshots=False))
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(history_df))


def test_late_changes_for_hot_key_merge_in_one_shuffle(
    spark, warehouse, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    initial_rows = generate_random_feed(8)
    history = warehouse.history("deals")
    hot_key_rows = [(0, str(n), None, None, day(4 + n % 3), n) for n in range(12_000)]
    late_rows = hot_key_rows + [
        row for row in generate_random_feed(9) if row[4] == day(5)
    ]
    log_df, initial_df, batch_df = (
        local_frame(spark, rows, SCHEMA)
        for rows in (initial_rows + late_rows, initial_rows, late_rows)
    )
    upserts.rebuild_from_changes(history, initial_df, CHANGE_FEED_LAYOUT)
    with patch.object(history, "merge", wraps=history.merge) as merge_spy:
        for _ in range(2):
            upserts.merge_changes(history, log_df, batch_df, CHANGE_FEED_LAYOUT)
            assert to_multiset(history.read()) == to_multiset(
                replay_feed(initial_rows + late_rows, snapshots=False)
            )
    # The other two shuffles are for looking up stored versions and reducing the hot key.
    assert (
        count_shuffles_with_column("note", merge_spy.call_args_list[0].args[0], capsys)
        == 3
    )


def test_applying_snapshots_matches_full_rebuild_and_preserves_closed_version_files(
    spark, warehouse
):
    feed = generate_random_feed(5)
    history = warehouse.history("funds")
    feed_df = local_frame(spark, feed, SCHEMA)
    upserts.apply_snapshots(
        history, feed_df, SNAPSHOT_FEED_LAYOUT, [day(n) for n in range(1, 5)]
    )
    closed_files = set(history.read([False]).inputFiles())
    upserts.apply_snapshots(
        history, feed_df, SNAPSHOT_FEED_LAYOUT, [day(n) for n in range(5, 9)]
    )
    assert to_multiset(history.read()) == to_multiset(replay_feed(feed, snapshots=True))
    assert closed_files and closed_files < set(history.read().inputFiles())
    with pytest.raises(ValueError, match="not newer"):
        upserts.apply_snapshots(history, feed_df, SNAPSHOT_FEED_LAYOUT, [day(8)])


def test_upsert_does_not_overwrite_newer_rows(spark, warehouse):
    table = warehouse.table("latest")
    for rows in [
        [(1, 5, "new"), (2, 1, "old")],
        [(1, 4, "late"), (2, 2, None), (3, 1, "added")],
    ]:
        batch_df = local_frame(spark, rows, "id int, revision int, text string")
        upserts.upsert_latest(table, batch_df, ["id"], ["revision"])
    assert to_multiset(table.read()) == to_multiset(
        [(1, 5, "new"), (2, 2, None), (3, 1, "added")]
    )


def test_history_union_drops_stale_and_duplicate_rows_and_matches_columns_by_name(
    spark,
):
    archive_df = local_frame(
        spark, [(day(2), "v1"), (None, "v2")], "end_at date, name string"
    )
    live_df = local_frame(
        spark,
        [("v1", day(2), None), ("v3", None, 7)],
        "name string, end_at date, added int",
    )
    assert to_multiset(history_union(archive_df, live_df)) == to_multiset(
        [("v1", day(2), None), ("v3", None, 7)]
    )
