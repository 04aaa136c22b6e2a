"""Tests for CRM and marketing replication, archiving, and incremental fund history."""

import pytest
from pyspark.sql.functions import col, expr, lit

from fundstrata.crm.archive import archive_versions
from fundstrata.crm.objects import CrmObject
from fundstrata.crm.replication import replicate
from fundstrata.funds.snapshots import extend_history
from fundstrata.marketing.replication import replicate_objects
from fundstrata.operators.frames import local_frame
from fundstrata.operators.history import history_union
from tests.support import (
    to_multiset,
    day,
    create_input_df,
    make_timestamp,
    stop_before_writing,
)

LEADS = CrmObject(
    "lead", "Id", ("Stage.Name",), changed_at="Changed", cursor="Pulled", deleted="Gone"
)


def pulls(spark, *rows: tuple):
    """Build CRM extracts from (id, stage or None for a delete, change day, extraction day) tuples."""
    records = [
        (
            key,
            stage,
            "private",
            make_timestamp(change_day),
            make_timestamp(extract_day),
            not stage,
        )
        for key, stage, change_day, extract_day in rows
    ]
    schema = "Id string, `Stage.Name` string, Unlisted string, Changed timestamp, Pulled timestamp, Gone boolean"
    return local_frame(spark, records, schema)


def versions(*rows: tuple):
    return to_multiset(
        (key, stage, make_timestamp(start), end and make_timestamp(end))
        for key, stage, start, end in rows
    )


def test_incremental_history_matches_full_load_with_late_rows_duplicates_and_deletes(
    spark, warehouse
):
    first_batch = [
        ("a", "new", 1, 10),
        ("a", None, 4, 10),
        ("A", None, 5, 10),
        ("b", "typo", 1, 10),
        ("c", "x", 1, 10),
    ]
    second_batch = [("a", "late", 2, 11), ("a", "back", 6, 11), ("A", "early", 3, 11)]
    second_batch += [("b", "fixed", 1, 11), ("c", None, 1, 11)]
    replica = replicate(warehouse, LEADS, pulls(spark, *first_batch))
    with stop_before_writing(replica):
        replicate(warehouse, LEADS, pulls(spark, *first_batch, *second_batch))
    replicate(warehouse, LEADS, pulls(spark, *first_batch, *second_batch))
    version_before_rerun = replica.version()
    replicate(warehouse, LEADS, pulls(spark, *first_batch, *second_batch))
    assert replica.version() == version_before_rerun
    assert to_multiset(replica.read()) == versions(
        ("a", "new", 1, 2),
        ("a", "late", 2, 4),
        ("a", "back", 6, None),
        ("A", "early", 3, 5),
        ("b", "fixed", 1, None),
    )


def test_writes_only_changed_rows_and_type_widening_preserves_values(spark, warehouse):
    def build_extract(ids_df, amount_expr: str, day_number: int):
        timestamp_cols = (
            lit(make_timestamp(day_number)).alias(name)
            for name in ("system_modstamp", "extracted_at")
        )
        return ids_df.select("id", expr(amount_expr).alias("amount"), *timestamp_cols)

    deals = CrmObject("deal", "id", ("amount",), deleted=None)
    replicate(warehouse, deals, build_extract(spark.range(5_000), "1", 1))
    replica = replicate(warehouse, deals, build_extract(spark.range(5), "1.75D", 2))
    assert spark.read.parquet(replica.path).count() == 5_000 + 2 * 5
    assert to_multiset(replica.read().filter("id = 0")) == to_multiset(
        [
            (0, 1.0, make_timestamp(1), make_timestamp(2)),
            (0, 1.75, make_timestamp(2), None),
        ]
    )
    with pytest.raises(TypeError, match="amount is stored as double"):
        replicate(warehouse, deals, build_extract(spark.range(5), "'007'", 3))


def test_replication_extends_imported_history(spark, warehouse):
    imported_rows = [
        ("a", "old", make_timestamp(1), make_timestamp(2)),
        ("a", "open", make_timestamp(4), None),
    ]
    schema = "Id string, `Stage.Name` string, start_at timestamp, end_at timestamp"
    warehouse.crm_replica(LEADS.name).overwrite(
        local_frame(spark, imported_rows, schema)
    )
    replica = replicate(warehouse, LEADS, pulls(spark, ("a", "new", 6, 10)))
    assert to_multiset(replica.read()) == versions(
        ("a", "old", 1, 2), ("a", "open", 4, 6), ("a", "new", 6, None)
    )


def test_replicates_wide_table(spark, warehouse):
    fields = tuple(f"field_{n}" for n in range(750))
    schema = f"id int, system_modstamp timestamp, extracted_at timestamp, {', '.join(f'{f} int' for f in fields)}"
    extracts_df = local_frame(
        spark,
        [(1, make_timestamp(n), make_timestamp(9), *range(n, n + 750)) for n in (1, 2)],
        schema,
    )
    replica = replicate(
        warehouse, CrmObject("wide", "id", fields, deleted=None), extracts_df
    )
    assert to_multiset(replica.read()) == to_multiset(
        [
            (1, *range(1, 751), make_timestamp(1), make_timestamp(2)),
            (1, *range(2, 752), make_timestamp(2), None),
        ]
    )


@pytest.fixture
def stages(spark, warehouse):
    history = [("a", "old", 1, 10), ("a", "recent", 5, 10), ("a", "now", 8, 10)]
    return replicate(warehouse, LEADS, pulls(spark, *history)), warehouse.crm_archive(
        LEADS.name
    )


def test_archiving_preserves_all_versions_after_failure_between_writes(stages):
    live, archive = stages
    all_versions = to_multiset(live.read())
    with stop_before_writing(live):
        archive_versions(live, archive, "Id", closed_before=day(8))
    assert to_multiset(history_union(archive.read(), live.read())) == all_versions
    archive_versions(live, archive, "Id", closed_before=day(8))
    archive_versions(live, archive, "Id", closed_before=day(8))
    assert to_multiset(archive.read()) == versions(("a", "old", 1, 5))
    assert to_multiset(live.read()) + to_multiset(archive.read()) == all_versions


def test_late_changes_are_merged_with_archived_versions(spark, warehouse, stages):
    live, archive = stages
    archive_versions(live, archive, "Id", closed_before=day(9))
    replicate(warehouse, LEADS, pulls(spark, ("a", "late", 3, 11)))
    assert to_multiset(live.read()) == versions(
        ("a", "late", 3, 5), ("a", "now", 8, None)
    )
    assert to_multiset(archive.read()) == versions(
        ("a", "old", 1, 3), ("a", "recent", 5, 8)
    )
    replicate(warehouse, LEADS, pulls(spark, ("a", "fixed", 5, 12)))
    assert to_multiset(history_union(archive.read(), live.read())) == versions(
        ("a", "old", 1, 3),
        ("a", "late", 3, 5),
        ("a", "fixed", 5, 8),
        ("a", "now", 8, None),
    )


def test_marketing_replication_writes_one_table_per_object_and_recovers_from_partial_failure(
    spark, warehouse
):
    rows = [
        ("forms", 2, 1, "kept"),
        ("../Forms", 1, 1, "old"),
        ("forms", 1, 2, "late"),
        ("../Forms", 2, 2, None),
    ]
    extracts_df = create_input_df(
        spark,
        "marketing_extracts",
        [
            {
                "object_name": o,
                "updated_at": make_timestamp(u),
                "synced_at": make_timestamp(s),
                "event_type": e,
            }
            for o, u, s, e in rows
        ],
        record_id=1,
    )
    replicate_objects(
        warehouse, extracts_df.filter(col("synced_at") == make_timestamp(1))
    )
    with stop_before_writing(warehouse.marketing_object("forms")):
        replicate_objects(warehouse, extracts_df)
    replicate_objects(warehouse, extracts_df)
    tables = {
        name: warehouse.marketing_object(name) for name in warehouse.marketing_objects()
    }
    versions_before_rerun = [table.version() for table in tables.values()]
    replicate_objects(warehouse, extracts_df)
    assert [table.version() for table in tables.values()] == versions_before_rerun
    event_types = {
        name: to_multiset(table.read().select("event_type"))
        for name, table in tables.items()
    }
    assert event_types == {"forms": {("kept",): 1}, "../Forms": {(None,): 1}}


def test_snapshot_backfill_matches_daily_runs(spark, warehouse):
    loads = [
        (1, 1, "a"),
        (3, 3, "b"),
        (2, 4, "too late"),
        (3, 4, "late fix"),
        (5, 6, "c"),
        (6, 6, "d"),
    ]
    rows = [
        {
            "snapshot_date": day(d),
            "load_dts": make_timestamp(load_day, 5),
            "fund_name": v,
        }
        for d, load_day, v in loads
    ]
    snapshots_df = create_input_df(
        spark, "fund_snapshots", rows, fund_id="f", source_file="s"
    )
    daily = warehouse.history("daily")
    backfilled = warehouse.history("at_once")
    for run_day in (1, 3, 4, 6, 7):
        extend_history(
            snapshots_df.filter(col("load_dts") < make_timestamp(run_day + 1)), daily
        )
    extend_history(snapshots_df, backfilled)
    assert daily.version() == 3
    expected = to_multiset(
        [
            ("a", day(1), day(3)),
            ("b", day(3), day(5)),
            ("c", day(5), day(6)),
            ("d", day(6), None),
        ]
    )
    for history in (daily, backfilled):
        assert (
            to_multiset(history.read().select("fund_name", "start_at", "end_at"))
            == expected
        )
