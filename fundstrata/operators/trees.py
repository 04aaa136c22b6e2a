"""Traversal of parent-child hierarchies of any depth, with cycle handling.

Inputs have one row per ``node`` with its ``parent``, which is another node or null. Each iteration
doubles the distance covered (pointer jumping), so a chain of a million edges takes twenty iterations,
and no iteration has more than one row per node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, struct

from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators.frames import union_all
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize, materialize_measured


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Return (node, root, depth) for every node. Root and depth are null if its path enters a cycle."""
    metrics = {"walking": count_if(~col("arrived"))}
    # A root points to itself at depth 0, so further iterations leave resolved paths unchanged.
    initial_exprs = [
        "coalesce(parent, node) AS at",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    ]
    paths_df, counts = materialize_measured(
        nodes_df.selectExpr("node", *initial_exprs), **metrics
    )
    prev_unresolved_count = None
    # Each iteration resolves at least the shortest remaining acyclic path, so no progress means only cycles remain.
    while counts["walking"] not in (0, prev_unresolved_count):
        prev_unresolved_count = counts["walking"]
        next_hop_df = paths_df.select(
            col("node").alias("at"), struct("at", "depth", "arrived").alias("onward")
        )
        extended_df = skew_join(paths_df, next_hop_df, ["at"]).selectExpr(
            "node", "onward.at", "depth + onward.depth AS depth", "onward.arrived"
        )
        paths_df, counts = materialize_measured(extended_df, **metrics)
    return paths_df.selectExpr(
        "node", "if(arrived, at, NULL) AS root", "if(arrived, depth, NULL) AS depth"
    )


def subtree_totals(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over each node and all its descendants.

    After each iteration, a node holds its subtree totals down to some distance and a pointer to its
    ancestor at that distance. Adding those totals to the ancestor's doubles the distance. A node is
    finalized once it has neither an ancestor nor a descendant at that distance. Nodes on a cycle share
    the total of all nodes that reach the cycle.
    """
    nodes_df = materialize(nodes_df)
    state_df = nodes_df.select(
        "node", col("parent").alias("at"), col("node").alias("least"), *measures
    )
    finalized_dfs, prev_receiver_count = [], None
    while True:
        state_df, counts = materialize_measured(
            _pointer_jump(state_df, measures),
            receivers=count_if("received"),
            lowered=count_if("lowered"),
        )
        # Only nodes on cycles keep receiving totals. A cycle's label converges once its minimum node ID
        # has propagated to all its nodes.
        if counts["receivers"] == 0 or (
            counts["receivers"] == prev_receiver_count and not counts["lowered"]
        ):
            break
        prev_receiver_count = counts["receivers"]
        is_active = col("received") | col("at").isNotNull()
        finalized_dfs.append(state_df.filter(~is_active))
        state_df = state_df.filter(is_active)
    totals_df = union_all([*finalized_dfs, state_df.filter(~col("received"))]).select(
        "node", *measures
    )
    return (
        totals_df.unionByName(_cycle_totals(nodes_df, state_df, measures))
        if counts["receivers"]
        else totals_df
    )


def _pointer_jump(state_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    contributions = state_df.filter(col("at").isNotNull()).groupBy(
        col("at").alias("node")
    )
    contributions = contributions.agg(
        struct(*(F.sum(name).alias(name) for name in measures)).alias("sent")
    )
    next_hop_df = state_df.select(
        col("node").alias("at"), struct("at", "least").alias("onward")
    )
    dtypes = dict(state_df.dtypes)
    return (
        skew_join(state_df, next_hop_df, ["at"], "left")
        .join(contributions, "node", "left")
        .select(
            "node",
            "onward.at",
            least("least", "onward.least").alias("least"),
            *(
                (col(m) + zero_if_null(col("sent")[m])).cast(dtypes[m]).alias(m)
                for m in measures
            ),
            col("sent").isNotNull().alias("received"),
            (col("onward.least") < col("least")).alias("lowered"),
        )
    )


def _cycle_totals(
    nodes_df: DataFrame, state_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals for nodes on cycles. In the final state, every non-null pointer targets a cycle node."""
    cycle_nodes_df = state_df.filter("received").select(
        "node", col("least").alias("cycle")
    )
    contributors_df = skew_join(
        state_df.select("node", "at"),
        cycle_nodes_df.withColumnRenamed("node", "at"),
        ["at"],
    )
    totals_df = (
        contributors_df.join(nodes_df, "node")
        .groupBy("cycle")
        .agg(*(F.sum(m).alias(m) for m in measures))
    )
    return skew_join(cycle_nodes_df, totals_df, ["cycle"]).drop("cycle")
