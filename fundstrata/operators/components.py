"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize, materialize_measured

_MERGES_PER_PLAN = 6
_UNHASHED_PASSES = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the (a, b) edge list, ignoring self-loops.

    Each component is labeled with an arbitrary one of its nodes. Each iteration merges every node into
    the node with the lowest hash among itself and its neighbours, using a new seed (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The graph shrinks by a constant factor per
    iteration regardless of topology, so long chains and hubs need no special handling. The first
    iterations compare node IDs instead, which contracts a star centered on its minimum node in one step.
    """
    mappings = []
    edges, metrics = materialize_measured(_normalize_edges(edges), edges=count("*"))
    while metrics["edges"] or not mappings:
        mappings.append(_merge_targets(edges, seed=len(mappings)))
        for endpoint in ("a", "b"):
            mapping = mappings[-1].withColumnRenamed("node", endpoint)
            edges = (
                skew_join(edges, mapping, [endpoint])
                .withColumn(endpoint, col("component"))
                .drop("component")
            )
        edges, metrics = materialize_measured(_normalize_edges(edges), edges=count("*"))

    # Propagate labels from the smallest graph back to the largest, so the full-size join runs only once.
    labels = mappings.pop()
    while mappings:
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = skew_join(mappings.pop(), final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
        if mappings and len(mappings) % _MERGES_PER_PLAN == 0:
            labels = materialize(labels)
    return labels


def connected_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Run :func:`connected_components` and label each component with its minimum node ID."""
    labels = materialize(connected_components(edges))
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(labels, min_nodes, ["component"]).select(
        "node", col("smallest").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashes = {
        c: lit(0) if seed < _UNHASHED_PASSES else xxhash64(lit(seed), c) for c in "ab"
    }
    endpoints = [struct(hashes[c].alias("hash"), col(c).alias("id")) for c in "ab"]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
    )
    return candidates.groupBy("node").agg(F.min("lowest")["id"].alias("component"))
