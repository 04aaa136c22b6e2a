"""Test warehouse table reads, writes and schema evolution."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from fundstrata.operators.frames import local_frame
from fundstrata.operators.upserts import upsert_latest
from fundstrata.sources.files import Folder
from fundstrata.sources.tables import BATCH, REMOVED
from fundstrata.sources.views import table_sql
from tests.support import to_multiset, day, stop_before_writing, collect_tuples


def test_append_matches_by_name_casts_and_adds_columns(spark, warehouse):
    table = warehouse.table("t").create("id bigint NOT NULL, `SIZE ($.MN)` string")
    table.append(local_frame(spark, [("x", 1)], "`SIZE ($.MN)` string, id int"))
    version = table.version()
    table.append(local_frame(spark, [(2, True)], "id bigint, added boolean"))
    table.create("other string")
    assert to_multiset(table.read()) == to_multiset([(1, "x", None), (2, None, True)])
    assert to_multiset(table.read_appended(version)) == to_multiset([(2, None, True)])


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    table = warehouse.table("t").create("id bigint NOT NULL")
    with pytest.raises(Exception, match="id is required"):
        table.append(local_frame(spark, [(1,), (None,)], "id bigint"))
    assert table.read().isEmpty()


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="no table"):
        warehouse.table("missing").read()


def test_interrupted_write_leaves_rows_and_progress_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.overwrite(spark.range(2), {"cursor": 1})
    with stop_before_writing(table):
        table.overwrite(spark.range(9), {"cursor": 2})
    assert (table.read().count(), table.progress()) == (2, {"cursor": 1})


def test_table_can_be_overwritten_from_itself_without_deleting_files(spark, warehouse):
    table = warehouse.table("t")
    table.overwrite(spark.range(2))
    original_df = table.read()
    table.overwrite(original_df.withColumn("id", col("id") + 10))
    assert (to_multiset(original_df), to_multiset(table.read())) == (
        to_multiset([(0,), (1,)]),
        to_multiset([(10,), (11,)]),
    )
    (unused_folder,) = table.unused_folders()
    assert all(Path(unused_folder).name in path for path in original_df.inputFiles())


def test_partitions_are_read_and_replaced_independently(spark, warehouse):
    table = warehouse.mart("m")
    df = local_frame(
        spark,
        [(day(1), 1), (day(2), 2), (day(3), 3), (None, 4)],
        "as_of_date date, n int",
    )
    table.overwrite(df)
    unchanged_files = table.read([day(3), None]).inputFiles()
    table.replace_slices([day(1), day(2)], df.filter("n = 2").withColumn("n", lit(20)))
    assert to_multiset(table.read()) == to_multiset(
        [(day(2), 20), (day(3), 3), (None, 4)]
    )
    assert len(unchanged_files) == 2 and set(unchanged_files) < set(
        table.read().inputFiles()
    )


def test_append_only_table_is_readable_as_plain_parquet(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(1))
    with stop_before_writing(table):
        table.append(spark.range(9))
    table.append(spark.range(1, 2).withColumn("added", lit("x")))
    assert to_multiset(
        spark.read.parquet(table.path).select("id", "added")
    ) == to_multiset([(0, None), (1, "x")])


def test_merge_results_are_consistent_across_reads_lookups_sql_and_compaction(
    spark, warehouse
):
    table = warehouse.table("t [1]")
    batches = [
        [
            (None, "old", None),
            (1, "old", False),
            (2, "old", None),
            (3, "old", None),
            (4, None, True),
        ],
        [
            (None, "new", None),
            (1, None, True),
            (2, None, True),
            (2, "same batch", None),
            (9, None, True),
        ],
        [(1, "back", None), (5, "added", None)],
        [(5, None, True)],
    ]
    for batch in batches:
        table.merge(
            local_frame(spark, batch, f"`the.id` int, v string, {REMOVED} boolean"),
            ["the.id"],
        )
    expected = to_multiset([(None, "new"), (1, "back"), (2, "same batch"), (3, "old")])
    assert (
        to_multiset(table.read())
        == to_multiset(spark.sql(table_sql(table)))
        == expected
    )
    assert to_multiset(
        table.lookup(local_frame(spark, [(1,), (5,)], "`the.id` int"), ["the.id"])
    ) == to_multiset([(1, "back")])
    table.compact()
    assert (
        to_multiset(table.read())
        == to_multiset(spark.sql(table_sql(table)))
        == expected
    )
    assert len(table.unused_folders()) == len(batches)


@pytest.mark.parametrize(
    ("by", "expected"), [([], [(2, 1), (3, 1)]), (["revision"], [(3, 1)])]
)
def test_filtered_lookup_excludes_superseded_rows(spark, warehouse, by, expected):
    table = warehouse.table("t")
    first_batch = [(1, 1, True), (2, 2, False), (3, 1, True), (4, 1, True)]
    for batch in [first_batch, [(1, 2, False), (2, 1, True), (4, 2, None)]]:
        table.merge(
            local_frame(spark, batch, "`the.id` int, revision int, open boolean"),
            ["the.id"],
            by,
        )
    result_df = table.lookup(
        spark.range(5).toDF("the.id"), ["the.id"], where=col("open")
    )
    assert to_multiset(result_df.drop("open")) == to_multiset(expected)


def test_small_upsert_writes_only_updated_keys(spark, warehouse):
    table = warehouse.table("t")
    df = spark.range(200_000).withColumn("revision", lit(1))
    upsert_latest(table, df, ["id"], ["revision"])
    upsert_latest(
        table,
        df.filter("id % 1000 = 0").withColumn("revision", lit(2)),
        ["id"],
        ["revision"],
    )
    assert dict(
        collect_tuples(spark.read.parquet(table.path).groupBy(BATCH).count())
    ) == {1: 200_000, 2: 200}
    assert dict(collect_tuples(table.read().groupBy("revision").count())) == {
        1: 199_800,
        2: 200,
    }


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("1", "1.75D", [1.0, 1.75]),
        ("1", "5000000000L", [1, 5_000_000_000]),
        ("1.75D", "1", [1.75, 1.0]),
        ("12345.25BD", "10.2549BD", [Decimal("12345.25"), Decimal("10.2549")]),
        ("7L", "0.5BD", [Decimal(7), Decimal("0.5")]),
    ],
)
def test_undeclared_column_type_widens_without_data_loss(
    spark, warehouse, first, second, expected
):
    table = warehouse.table("t")
    for value in (first, second):
        table.append(spark.sql(f"SELECT {value} AS amount"))
    assert to_multiset(table.read()) == to_multiset((value,) for value in expected)


@pytest.mark.parametrize("value", ["1.75D", "'text'"])
def test_incompatible_type_raises_error_with_column_name(spark, warehouse, value):
    table = warehouse.table("t")
    table.append(spark.sql("SELECT 1L AS amount"))
    with pytest.raises(TypeError, match="amount is stored as bigint"):
        table.append(spark.sql(f"SELECT {value} AS amount"))


def test_publish_does_not_overwrite_existing_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name in ("first", "second"):
        folder.write_bytes(f"{name}/file", name.encode())
    folder.publish("first", "final")
    with pytest.raises(FileExistsError):
        folder.publish("second", "final")
    assert folder.read_bytes("final/file") == b"first"
