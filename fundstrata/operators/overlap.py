"""Exact top-N partners per member by shared group count, without enumerating all pairs in large groups.

Inputs are distinct (member, group) rows. Small groups are counted with a self-join, at a bounded cost per row.
Large groups are sorted by ascending size and handled with three optimizations:

* Each pair is counted in the smallest large group it shares. Its other shared large groups sort later, so only
  the suffix of each member's group list after that group matters (the ``tail`` column).
* Within a group, members with the same suffix are equivalent, and only the lowest IDs can win a tie. Larger
  groups have fewer, shorter suffixes; the largest has a single suffix regardless of its member count.
* A group's suffixes are compared by matrix multiplication in bounded-size tiles, and only the top candidates
  for each suffix are emitted.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import top_per_key
from fundstrata.session import materialize, materialize_measured

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMN_BATCH_SIZE = 4096


def top_partners(
    memberships: DataFrame,
    n: int,
    max_small_group_size: int = 256,
    block_rows: int = 2048,
) -> DataFrame:
    """Return (member, rank, partner, shared) for each member's top ``n`` partners by shared group count.

    Ties are broken by lowest partner ID. ``max_small_group_size`` and ``block_rows`` affect the plan, not the result.
    """
    memberships = materialize(memberships)
    sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    indexed = sizes.filter(col("size") > max_small_group_size).withColumn(
        "number", monotonically_increasing_id()
    )
    large_groups, metrics = materialize_measured(indexed, groups=count("*"))
    small_memberships = skew_join(memberships, large_groups, ["group"], "left_anti")
    pairs = (
        small_memberships.join(
            small_memberships.withColumnRenamed("member", "partner"), "group"
        )
        .groupBy("member", "partner")
        .agg(count("*").alias("shared"))
    )
    if metrics["groups"]:
        large_memberships = materialize(
            skew_join(memberships, large_groups, ["group"]).drop("group")
        )
        # Take the max: every count is a lower bound, and any pair that can rank also appears with its exact count.
        candidates = _add_large_group_counts(pairs, large_memberships).unionByName(
            _large_group_candidates(large_memberships, n + 1, block_rows)
        )
        pairs = candidates.groupBy("member", "partner").agg(
            F.max("shared").alias("shared")
        )
    non_self_pairs = pairs.filter(col("member") != col("partner"))
    ranked = top_per_key(
        non_self_pairs, ["member"], [desc("shared"), "partner"], n, "rank"
    )
    return ranked.select("member", "rank", "partner", "shared")


def _add_large_group_counts(
    pairs: DataFrame, large_memberships: DataFrame
) -> DataFrame:
    """Add shared large groups to each pair's count, probing from the side with fewer large groups."""
    degrees = large_memberships.groupBy("member").count()
    for side in ("member", "partner"):
        pairs = skew_join(pairs, degrees.toDF(side, f"{side}_groups"), [side], "left")
    member_key, partner_key = (
        struct(col(f"{s}_groups").alias("n"), col(s).alias("id"))
        for s in ("member", "partner")
    )
    ordered_pairs = pairs.filter(member_key < partner_key).select(
        "member", "partner", "shared"
    )
    probes = skew_join(ordered_pairs, large_memberships, ["member"])
    matches = skew_join(
        probes,
        large_memberships.withColumnRenamed("member", "partner"),
        ["partner", "number"],
        "left_semi",
    )
    grouped_counts = ordered_pairs.union(
        matches.select("member", "partner", lit(1))
    ).groupBy("member", "partner")
    symmetric_pairs_expr = (
        "stack(2, member, partner, partner, member) AS (member, partner)"
    )
    return grouped_counts.agg(F.sum("shared").alias("shared")).selectExpr(
        symmetric_pairs_expr, "shared"
    )


def _large_group_candidates(
    large_memberships: DataFrame, n: int, block_rows: int
) -> DataFrame:
    """Return the top ``n`` partners per member and large group, counting shared groups from that group onward."""
    groups_by_size = sort_array(collect_list(struct("size", "number")))["number"]
    suffixes = materialize(
        large_memberships.groupBy("member")
        .agg(groups_by_size.alias("groups"))
        .select("*", posexplode("groups").alias("place", "number"))
        .select(
            "member",
            "number",
            F.slice("groups", col("place") + 2, size("groups")).alias("tail"),
        )
    )
    representatives = materialize(
        top_per_key(suffixes, ["number", "tail"], ["member"], n, "place")
    )
    block_counts = representatives.groupBy("number").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    tiled = skew_join(representatives, block_counts, ["number"]).withColumns(
        {
            "own": pmod(xxhash64("tail"), col("blocks")),
            "any": expr("explode(sequence(0, blocks - 1))"),
        }
    )
    queries = tiled.filter("place = 1").selectExpr(
        "number", "own AS x", "any AS y", "true AS asks", "tail", "member"
    )
    candidates = tiled.selectExpr(
        "number", "any AS x", "own AS y", "false AS asks", "tail", "member"
    )
    schema = representatives.selectExpr(
        "number", "tail", "member AS partner", "0L AS shared"
    ).schema.toNullable()
    top_per_tile = (
        queries.union(candidates)
        .groupBy("number", "x", "y")
        .applyInArrow(lambda tile: _top_partners_in_tile(tile, n), schema)
    )
    top_per_suffix = top_per_key(
        top_per_tile, ["number", "tail"], [desc("shared"), "partner"], n, "place"
    )
    return skew_join(suffixes, top_per_suffix, ["number", "tail"]).select(
        "member", "partner", "shared"
    )


def _top_partners_in_tile(tile: pa.Table, n: int) -> pa.Table:
    """Return the ``n`` candidates with the most shared groups for each query suffix in a tile."""
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"])).sort_by("member")
    groups = np.intersect1d(
        *(pc.list_flatten(side["tail"]).to_numpy() for side in (queries, candidates))
    )
    shared_counts = np.ones((len(queries), len(candidates)), np.int32)
    for start in range(0, len(groups), _COLUMN_BATCH_SIZE):
        query_matrix, candidate_matrix = (
            _membership_matrix(side["tail"], groups[start : start + _COLUMN_BATCH_SIZE])
            for side in (queries, candidates)
        )
        shared_counts += (query_matrix @ candidate_matrix.T).astype(np.int32)
    col_idx = np.argsort(-shared_counts, axis=1, kind="stable")[:, :n]
    row_idx = np.repeat(np.arange(len(queries)), col_idx.shape[1])
    col_idx = col_idx.ravel()
    result = (
        queries.select(["number", "tail"])
        .take(row_idx)
        .append_column("partner", candidates["member"].take(col_idx))
    )
    return result.append_column(
        "shared", pa.array(shared_counts[row_idx, col_idx], pa.int64())
    )


def _membership_matrix(suffixes: pa.ChunkedArray, groups: np.ndarray) -> np.ndarray:
    """Build a binary membership matrix with a row per suffix and a column per entry in the sorted ``groups``."""
    row_idx = pc.list_parent_indices(suffixes).to_numpy()
    group_ids = pc.list_flatten(suffixes).to_numpy()
    mask = np.isin(group_ids, groups)
    matrix = np.zeros((len(suffixes), len(groups)), np.float32)
    matrix[row_idx[mask], np.searchsorted(groups, group_ids[mask])] = 1
    return matrix
