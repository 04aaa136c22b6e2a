"""Tests for tree, connected-component and network operators against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from fundstrata.operators import networks, trees
from fundstrata.operators.components import (
    connected_components,
    connected_components_by_min_node,
)
from fundstrata.operators.frames import local_frame
from fundstrata.operators.overlap import top_partners
from tests.support import to_multiset, collect_tuples

MEMBERSHIP_SCHEMA = "member int, group int"


def make_forest(with_cycles: bool) -> dict[int, int | None]:
    """Build a parent map with a deep chain and a hub; optionally add a self-loop, an 8-cycle and an 11-cycle with a long tail."""
    parents = {
        0: None,
        1: None,
        **{n: n - 1 for n in range(2, 40)},
        **dict.fromkeys(range(40, 70), 5),
    }
    if with_cycles:
        parents |= {70: 70, 71: 70}
        parents |= {100 + n: 100 + (n + 1) % 8 for n in range(8)}
        parents |= {200 + n: 200 + (n + 3) % 11 for n in range(11)}
        parents |= {80 + n: 81 + n for n in range(19)} | {99: 205}
    return parents


def ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("with_cycles", [False, True])
def test_roots_and_subtree_totals(spark, with_cycles):
    parents = make_forest(with_cycles)
    paths = {node: ancestor_path(parents, node) for node in parents}
    nodes_df = local_frame(
        spark,
        [(n, p, n * n) for n, p in parents.items()],
        "node int, parent int, weight bigint",
    )
    root_and_depth = {
        n: (path[-1], len(path) - 1)
        for n, path in paths.items()
        if parents[path[-1]] is None
    }
    expected_roots = [
        (node, *root_and_depth.get(node, (None, None))) for node in parents
    ]
    expected_totals = [
        (ancestor, sum(n * n for n, path in paths.items() if ancestor in path))
        for ancestor in parents
    ]
    assert to_multiset(trees.resolve_roots(nodes_df)) == to_multiset(expected_roots)
    assert to_multiset(trees.subtree_totals(nodes_df, ["weight"])) == to_multiset(
        expected_totals
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *((200, n) for n in range(201, 240)),
        (300, 301),
        (301, 302),
        (302, 300),
        (301, 300),
    ]
    edges_df = local_frame(spark, [*edges, (9, None), (400, 400)], "a int, b int")
    components = defaultdict(set)
    for node, component in collect_tuples(connected_components(edges_df)):
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(120)),
        set(range(200, 240)),
        {300, 301, 302},
    ]
    assert to_multiset(connected_components_by_min_node(edges_df)) == to_multiset(
        (node, min(nodes)) for nodes in components.values() for node in nodes
    )


def random_memberships(seed: int, sizes: list[int]) -> list[tuple[int, int]]:
    """Sample groups of the given sizes from 150 members, then add member 75 to every even-numbered group."""
    rng = random.Random(seed)
    rows = {
        (member, group)
        for group, size in enumerate(sizes)
        for member in rng.sample(range(150), size)
    }
    return sorted(rows | {(75, group) for group in range(0, len(sizes), 2)})


@pytest.mark.parametrize(
    ("sizes", "small_group"),
    [
        ([2, 3, 5] * 30, 256),
        ([120] + [1, 2, 4] * 20, 8),
        ([140, 140, 100, 30, 12, 12] + [2, 3, 6] * 25, 8),
        ([75] * 9 + [2, 3] * 20, 8),
        ([2, 3, 7, 20] * 10, 1),
    ],
    ids=[
        "small groups",
        "one hot group",
        "overlapping hot groups",
        "many hot groups",
        "only large groups",
    ],
)
def test_top_partners_match_brute_force(spark, sizes, small_group):
    rows = random_memberships(len(sizes), sizes)
    groups_by_member = defaultdict(set)
    for member, group in rows:
        groups_by_member[member].add(group)
    expected = []
    for member, groups in groups_by_member.items():
        partners = sorted(
            (-len(groups & other_groups), other)
            for other, other_groups in groups_by_member.items()
            if other != member
        )
        expected += [
            (member, rank, other, -neg_overlap)
            for rank, (neg_overlap, other) in enumerate(partners[:5], 1)
            if neg_overlap
        ]
    assert to_multiset(
        top_partners(
            local_frame(spark, rows, MEMBERSHIP_SCHEMA), 5, small_group, block_rows=40
        )
    ) == to_multiset(expected)


def test_top_partners_avoids_pair_explosion_in_large_groups(spark):
    memberships_df = spark.range(100_000).selectExpr(
        "id AS member", "explode(array(1, 2)) AS group"
    )
    partner_counts_df = (
        top_partners(memberships_df, 2).groupBy("rank", "partner", "shared").count()
    )
    assert to_multiset(partner_counts_df) == to_multiset(
        [(1, 0, 2, 99_999), (1, 1, 2, 1), (2, 1, 2, 99_998), (2, 2, 2, 2)]
    )


def test_top_partners_with_dense_memberships(spark):
    membership_matrix = np.random.default_rng(1).random((6_000, 16)) < 0.5
    overlap = membership_matrix.astype(np.float32) @ membership_matrix.T
    np.fill_diagonal(overlap, 0)
    top_ids = np.argsort(-overlap.astype(np.int8), axis=1, kind="stable")[
        :, :5
    ].tolist()
    ranked = [
        (member, *ranked_partner)
        for member, row in enumerate(top_ids)
        for ranked_partner in enumerate(row, start=1)
    ]
    expected = [
        (member, rank, other, int(count))
        for member, rank, other in ranked
        if (count := overlap[member, other])
    ]
    assert to_multiset(
        top_partners(
            local_frame(
                spark, np.argwhere(membership_matrix).tolist(), MEMBERSHIP_SCHEMA
            ),
            5,
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("links_per_part", [1_000, 7], ids=["whole", "split"])
def test_influence_matches_reference_pagerank(spark, links_per_part):
    rows = random_memberships(1, [90] + [1, 2, 4] * 20)
    degree = Counter(member for member, _ in rows)
    group_sizes = Counter(group for _, group in rows)
    scores = dict.fromkeys(degree, 1 / len(degree))
    for _ in range(3):
        group_scores = {
            g: sum(
                scores[member] / degree[member] for member, group in rows if group == g
            )
            for g in group_sizes
        }
        scores = dict.fromkeys(degree, 0.15 / len(degree))
        for member, group in rows:
            scores[member] += 0.85 * group_scores[group] / group_sizes[group]
    result = collect_tuples(
        networks.influence(
            local_frame(spark, rows, MEMBERSHIP_SCHEMA),
            3,
            links_per_part=links_per_part,
        )
    )
    assert {member: group_count for member, group_count, _ in result} == degree
    assert {member: score for member, _, score in result} == pytest.approx(scores)


@pytest.mark.parametrize("links_per_part", [1_000, 1], ids=["whole", "split"])
def test_nearest_source_prefers_fewest_hops_then_lowest_id(spark, links_per_part):
    groups = [(9, 1), (8, 1), (1, 2), (2, 3), (3, 4), (4, 7), (5, 6), (8, 9)]
    memberships_df = local_frame(
        spark,
        [(member, n) for n, group in enumerate(groups) for member in group],
        MEMBERSHIP_SCHEMA,
    )
    sources_df = local_frame(
        spark, [(7,), (8,), (9,), (9,), (99,), (None,)], "member int"
    )
    expected = [
        (7, 0, 7),
        (8, 0, 8),
        (9, 0, 9),
        (1, 1, 8),
        (4, 1, 7),
        (2, 2, 8),
        (3, 2, 7),
    ]
    nearest_df = networks.find_nearest_source(
        memberships_df, sources_df, links_per_part
    )
    assert to_multiset(nearest_df) == to_multiset(
        [*expected, (5, None, None), (6, None, None)]
    )
