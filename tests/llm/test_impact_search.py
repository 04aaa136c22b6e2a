"""Tests comparing impact-ordered search with brute-force scoring of every vector."""

import math

import numpy as np
import pytest
from pyspark import TaskContext

from fundstrata.llm import impact_search
from fundstrata.llm.impact_search import (
    IndexShard,
    build_index,
    quantise_vectors,
    search,
)
from tests.llm.corpus import documents
from tests.support import to_multiset

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int, query_stride: int) -> list[tuple]:
    non_null_rows = [row for row in rows if None not in row]
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in non_null_rows
        if all(x is not None and abs(x) < 1e6 for x in vector)
    ]
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    result = []
    for query_id in {vec_id for vec_id, _ in vectors if vec_id % query_stride == 0}:
        best_scores = {}
        for query in (vector for vec_id, vector in vectors if vec_id == query_id):
            for vec_id, vector in vectors:
                score = sum(a * b for a, b in zip(query, vector, strict=False))
                best_scores[vec_id] = max(score, best_scores.get(vec_id, score))
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in best_scores.items()
            if vec_id != query_id
        )[:k]
        result += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return result


@pytest.mark.parametrize(
    ("shard_vectors", "lane_blocks", "k"),
    [(10_000, 100, 10), (150, 1, 3), (400, 2, 2000)],
)
def test_search_matches_brute_force(spark, shard_vectors, lane_blocks, k):
    rng = np.random.default_rng(k)
    dense = rng.normal(0, 0.3, (600, 12))
    sparse = dense[:200] * (rng.random((200, 12)) < 0.2)
    vectors = [*dense.tolist(), *sparse.tolist(), *[dense[0].tolist()] * 300]
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e30],
        [0.5],
        [-0.0001] * 20,
        [-2.0] * 12,
    ]
    rows = [
        *enumerate(vectors),
        *((-50 * n, vector) for n, vector in enumerate(edge_cases, start=1)),
    ]
    rows += [rows[7], (None, vectors[1]), (50, vectors[2]), (3, vectors[0])]
    vectors_df = quantise_vectors(documents(spark, rows, VECTOR_SCHEMA))
    index_df = build_index(vectors_df, shard_vectors)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = search(
        index_df, queries_df, k, block_queries=10, lane_blocks=lane_blocks
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows, k, 50))


def test_queries_for_one_shard_are_distributed_across_tasks(spark, monkeypatch):
    def report_partition_id(shard_batch, k):
        query_ids = shard_batch["queries"].flatten().field("vec_id")
        return [
            query_ids,
            [TaskContext.get().partitionId()] * len(query_ids),
            query_ids,
        ]

    monkeypatch.setattr(impact_search, "_search_shard", report_partition_id)
    vectors_df = quantise_vectors(
        documents(spark, [(vec_id, [1.0]) for vec_id in range(400)], VECTOR_SCHEMA)
    )
    result_df = search(
        build_index(vectors_df), vectors_df, 1, block_queries=10, lane_blocks=4
    )
    queries_per_task = [
        row["count"] for row in result_df.groupBy("vec_id").count().collect()
    ]
    assert sum(queries_per_task) == 400 and max(queries_per_task) < 200


def test_pruning_keeps_top_k_and_leaves_few_candidates_to_rescore(spark):
    vectors = np.random.default_rng(0).normal(0, 0.2, (3000, 32))
    index_df = build_index(
        quantise_vectors(documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA))
    )
    shard = IndexShard(index_df.toArrow().to_batches()[0])
    for query in shard.matrix[:30]:
        candidates = shard.possible_members(query, 10)
        assert len(candidates) <= 300 and set(
            np.argsort(-shard.matrix @ query)[:10]
        ) <= set(candidates)


def test_empty_input_or_single_vector_returns_no_rows(spark):
    for rows in ([], [(0, [])]):
        vectors_df = quantise_vectors(documents(spark, rows, VECTOR_SCHEMA))
        assert search(build_index(vectors_df), vectors_df, 10).isEmpty()
