"""Tests for distributed quintile scoring against Spark's single-task NTILE."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from fundstrata.operators.frames import local_frame
from fundstrata.operators.ranking import with_quintile
from tests.support import to_multiset, collect_tuples


def test_larger_buckets_come_first_and_null_ranks_last(spark):
    ranks_df = local_frame(
        spark, [(rank,) for rank in [None, 6, 5, 4, 3, 2, 1]], "rank int"
    )
    scored_df = with_quintile(ranks_df, "score", [asc_nulls_last("rank")])
    assert dict(collect_tuples(scored_df)) == {
        1: 5,
        2: 5,
        3: 4,
        4: 4,
        5: 3,
        6: 2,
        None: 1,
    }


@pytest.mark.parametrize("groups", [5, 10])
def test_scores_match_ntile_across_window_partition_sizes(
    spark, many_partitions, groups
):
    choice = random.Random(groups).choice
    sizes = {None: 400, **{size: size for size in range(1, 24)}}
    ranks = [None, *range(9)]
    eligibility_flags = [True, True, False, None]
    rows = [
        (list_id, choice(ranks), choice(eligibility_flags))
        for list_id, size in sizes.items()
        for _ in range(size)
    ]
    df = local_frame(spark, rows, "list int, rank int, counts boolean")
    order_by = [asc_nulls_last("rank")]
    ntile = F.ntile(groups).over(
        Window.partitionBy("list", "counts").orderBy(*order_by)
    )
    expected_df = df.withColumn("score", when(col("counts"), groups + 1 - ntile))
    scored_df = with_quintile(
        df, "score", order_by, within=["list"], eligible=col("counts"), groups=groups
    )
    assert to_multiset(scored_df) == to_multiset(expected_df)


def test_tied_rows_are_spread_across_blocks(spark, many_partitions):
    tied_df = spark.range(0, 1000, numPartitions=8).select(
        (col("id") * 0).alias("rank")
    )
    scored_df = with_quintile(tied_df, "score", [col("rank")])
    assert to_multiset(scored_df) == {(0, score): 200 for score in range(1, 6)}
    assert len(scored_df.inputFiles()) >= 4
