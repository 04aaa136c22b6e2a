"""Tests for shard balance and rebalancing in the weighted hash tree."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from fundstrata.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, get_executed_plan

TREE = ShardTree.uniform(2, 2, 4)
NUM_KEYS = 60_000


def moves(spark, old_tree: ShardTree, new_tree: ShardTree) -> Counter:
    """Count keys per (source shard, target shard) pair, including keys that do not move."""
    return to_multiset(
        spark.range(NUM_KEYS).select(
            old_tree.locate(col("id")).alias("a"), new_tree.locate(col("id")).alias("b")
        )
    )


def assert_shares_follow_weights(move_counts: Counter, tree: ShardTree) -> None:
    total_weight = sum(shard.weight for shard in tree.shards)
    for shard in tree.shards:
        key_count = sum(
            count
            for (_, target), count in move_counts.items()
            if target == shard.number
        )
        assert key_count == pytest.approx(
            NUM_KEYS * shard.weight / total_weight, rel=0.07
        )


def test_adding_shards_moves_rows_only_to_new_shards_by_weight(spark):
    expanded_tree = TREE.grown("region0", "rack1").grown(
        "new region", "rack0", count=2, weight=2
    )
    move_counts = moves(spark, TREE, expanded_tree)
    assert all(source == target or target >= 16 for source, target in move_counts)
    assert_shares_follow_weights(move_counts, expanded_tree)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    reweighted_tree = TREE.reweighted({4: 0, 5: 2})
    move_counts = moves(spark, TREE, reweighted_tree)
    assert {shard for pair in move_counts if pair[0] != pair[1] for shard in pair} == {
        4,
        5,
        6,
        7,
    }
    assert_shares_follow_weights(move_counts, reweighted_tree)


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    move_counts = moves(spark, TREE, TREE.reweighted({0: 3}))
    for source, target in (pair for pair in move_counts if pair[0] != pair[1]):
        # At the level where the old and new paths diverge, the new path enters the subtree containing shard 0.
        subtree_size = next(
            size for size in (8, 4, 1) if source // size != target // size
        )
        assert target // subtree_size == 0


def test_slots_are_contiguous_and_deterministic_with_hot_key_and_nulls(
    spark, many_partitions
):
    rows = [
        *((n, "") for n in range(900)),
        *((7, str(n)) for n in range(450)),
        *((None, t) for t in EDGE_CASE_TEXTS * 2),
    ]
    docs = documents(spark, rows)
    sharded_df, rerun_df = (
        assign_shards(docs.repartition(num_partitions), TREE, spread_by=["text"])
        for num_partitions in (1, 5)
    )
    assert to_multiset(sharded_df) == to_multiset(rerun_df)
    assert to_multiset(sharded_df.select("doc_id", "text", "block")) == to_multiset(
        (*r, "extra") for r in rows
    )
    slots = to_multiset(sharded_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in slots.elements())
    assert slots == to_multiset(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("Python", "Arrow", "SinglePartition, ENSURE")
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(500).toDF("doc_id"), TREE, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 16
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 500


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert assign_shards(documents(spark, []), TREE).isEmpty()
    for shards in [
        (),
        (Shard(0, "a", "a", -1),),
        (Shard(0, "a", "a"), Shard(0, "b", "b")),
    ]:
        with pytest.raises(ValueError):
            ShardTree(shards)
