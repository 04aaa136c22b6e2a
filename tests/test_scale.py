"""Tests for the physical plan properties that determine performance at scale."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from fundstrata.catalog import all_queries
from fundstrata.operators.history import FeedLayout, repartition_by_key
from fundstrata.operators.joins import fan_out_join, skew_join
from fundstrata.operators.latest import latest_per_key
from fundstrata.sources.records import with_headers
from fundstrata.streaming.files import feed_columns, load_new_files
from tests.support import to_multiset, day, get_executed_plan


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


@pytest.fixture
def as_if_large(settings) -> None:
    """Disable auto-broadcast and lower AQE size thresholds so Spark plans small inputs like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(hot_rows, as_if_large, how):
    totals = hot_rows.filter("key % 2 = 0").groupBy("key").count()

    def get_aggregated_plan(joined) -> str:
        return get_executed_plan(joined.groupBy("key").sum())

    assert "skew=true" not in get_aggregated_plan(hot_rows.join(totals, "key", how))
    assert "skew=true" in get_aggregated_plan(skew_join(hot_rows, totals, ["key"], how))


def test_chained_skew_joins_both_split_hot_key(hot_rows, as_if_large):
    with_counts = skew_join(hot_rows, hot_rows.groupBy("key").count(), ["key"], "left")
    joined = skew_join(with_counts, hot_rows.groupBy("key").max("id"), ["key"], "left")
    assert get_executed_plan(joined.groupBy().sum()).count("skew=true") == 2


def test_fan_out_join_splits_hot_key_on_right_side_of_left_join(
    spark, hot_rows, as_if_large
):
    keys = spark.range(10).toDF("key")
    assert "skew=true" not in get_executed_plan(
        skew_join(keys, hot_rows, ["key"], "left")
    )
    assert "skew=true" in get_executed_plan(fan_out_join(keys, hot_rows, ["key"]))
    assert to_multiset(fan_out_join(keys, hot_rows, ["key"])) == to_multiset(
        keys.join(hot_rows, "key", "left")
    )


def test_skew_join_rejects_mismatched_join_key_types(hot_rows):
    with pytest.raises(TypeError, match="same type"):
        skew_join(hot_rows, hot_rows.select(col("key").cast("int")), ["key"])


def test_latest_per_key_applies_window_group_limit_before_shuffle(hot_rows):
    pre_shuffle_plan = get_executed_plan(
        latest_per_key(hot_rows, ["key"], ["id"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("territory_call_list", "EqualTo(as_of_date,2025-06-30)", "email_address"),
        ("contact_identity", "IsNull(end_at)", "billing_city"),
        ("next_snapshot", "EqualTo(snapshot_date,2025-05-12)", "rescued_data"),
        ("failure_report", "GreaterThanOrEqual(created_timestamp", "error_message"),
        ("investor_positions_month_end", "LessThanOrEqual(snapshot_date", "notes"),
        (
            "approx_campaign_reach",
            "EqualTo(object_name,email_events)",
            "properties_json",
        ),
    ],
)
def test_queries_use_predicate_pushdown_and_column_pruning(
    spark, settings, tiny_data, name, pushed, unread
):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )
    plan = get_executed_plan(all_queries()[name](spark, tiny_data))
    assert pushed in plan and unread not in plan
    assert not any(
        slow_operator in plan
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


def test_month_end_totals_use_three_shuffles_with_map_side_group_limit(
    spark, tiny_data
):
    stages = get_executed_plan(
        all_queries()["investor_positions_month_end"](spark, tiny_data)
    ).split("Exchange")
    assert len(stages) == 4 and "WindowGroupLimit" in stages[-1]


def test_change_feed_anomalies_shuffles_by_deal_id_once(spark, tiny_data):
    plan = get_executed_plan(all_queries()["change_feed_anomalies"](spark, tiny_data))
    assert plan.count("Exchange hashpartitioning(deal_id") == 1


def test_repartition_by_key_preserves_partition_count_and_avoids_skew(hot_rows):
    layout = FeedLayout(keys=("key",), values=("id",), arrival=())
    feed = hot_rows.union(hot_rows).withColumn("snapshot_date", lit(day(1)))
    shuffled = repartition_by_key(feed, layout)
    partition_sizes = to_multiset(shuffled.select(spark_partition_id())).values()
    assert len(partition_sizes) == 16 and max(partition_sizes) < 3_000
    assert to_multiset(shuffled.filter("key = 0").select("id")) == to_multiset(
        [(29_997,)]
    )


def test_reads_headers_of_many_small_files_in_few_tasks(warehouse, settings, tmp_path):
    # Synthetic data: duplicate records, null keys, files without records, and a column present in only one file.
    file_contents = {
        f"t_{number}_20250101.csv": "ID|V\n1|a\n|b" for number in range(150)
    }
    file_contents |= {
        "empty.csv": "",
        "blank.csv": "\n",
        "bare.csv": "ID|V|UNUSED",
        "odd.csv": "NEW|ID\nn|2|x",
        "a.txt": "A",
    }
    landing = tmp_path / "landing"
    bronze = warehouse.bronze("t")
    landing.mkdir()
    for name, text in file_contents.items():
        (landing / name).write_text(text)
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    with patch(
        "fundstrata.streaming.files.with_headers", wraps=with_headers
    ) as with_headers_spy:
        load_new_files(str(landing), bronze)
    assert 1 < with_headers_spy.call_args.args[0].rdd.getNumPartitions() <= 5
    assert (
        list(feed_columns(bronze)) == ["ID", "NEW", "V", "UNUSED"]
        and bronze.progress()["passed_over"] == 1
    )
    assert to_multiset(
        bronze.read().select("ID", "V", "NEW", "_rescued_data", "snapshot_date")
    ) == {
        ("1", "a", None, None, day(1)): 150,
        (None, "b", None, None, day(1)): 150,
        ("2", None, "n", '{"_c2":"x"}', None): 1,
    }
