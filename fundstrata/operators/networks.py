"""Breadth-first search and PageRank over a bipartite graph of members and groups.

Inputs are distinct (member, group) rows. Messages pass from members to groups and back, so a group
of n members costs n rows per iteration instead of n^2 member-to-member edges.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from fundstrata.operators.frames import union_all
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize, materialize_measured

_STEPS_PER_PLAN = 5


def find_nearest_source(
    memberships: DataFrame, sources: DataFrame, links_per_part: int = 100_000
) -> DataFrame:
    """Return (member, hops, source) for each member's nearest source, using multi-source breadth-first search.

    Ties are broken by lowest source ID; ``hops`` and ``source`` are null for unreachable members. Edges are
    partitioned once per direction, and each hop shuffles only the frontier. Visited members' edges are pruned
    whenever they make up half of those remaining. Nodes with more than ``links_per_part`` edges are salted.
    """
    memberships = materialize(memberships)
    members, groups = (
        _Side(memberships, name, links_per_part) for name in ("member", "group")
    )
    edges = _index_links(memberships, members, groups)
    new_nodes = members.nodes.join(sources, "member", "left_semi").withColumnRenamed(
        "member", "source"
    )
    levels = []
    cached = []
    num_edges = members.links
    num_visited_edges = 0
    try:
        for hops in count():
            frontier, metrics = materialize_measured(
                new_nodes.withColumn("hops", lit(hops)), links=F.sum(members.degree)
            )
            levels.append(frontier)
            if (
                not metrics["links"]
                or num_visited_edges + metrics["links"] == num_edges
            ):
                break
            if 2 * num_visited_edges >= num_edges:
                edges = materialize(
                    skew_join(
                        edges, union_all(levels[:-1]), [members.number], "left_anti"
                    )
                )
                num_edges, num_visited_edges = num_edges - num_visited_edges, 0
            if not num_visited_edges:
                _unpersist_all(cached)
                cached = [
                    members.links_to(groups, edges).persist(),
                    groups.links_to(members, edges).persist(),
                ]
            num_visited_edges += metrics["links"]
            neighbours = groups.pass_least(
                members.pass_least(frontier, cached[0], groups), cached[1], members
            )
            # The graph is undirected, so any already visited neighbour is in one of the last two levels.
            new_nodes = neighbours.join(
                union_all(levels[-2:]), members.number, "left_anti"
            )
    finally:
        _unpersist_all(cached)
    return members.nodes.join(union_all(levels), members.number, "left").select(
        "member", "hops", "source"
    )


def influence(
    memberships: DataFrame,
    num_iterations: int = 20,
    damping: float = 0.85,
    links_per_part: int = 100_000,
) -> DataFrame:
    """Return (member, groups, influence), where influence is PageRank over a member-group-member random walk.

    Edges are partitioned once per direction and cached, so only scores are shuffled. A member or
    group with more than ``links_per_part`` edges is salted across several tasks.
    """
    memberships = materialize(memberships)
    members, groups = (
        _Side(memberships, name, links_per_part) for name in ("member", "group")
    )
    edges = _index_links(memberships, members, groups)
    member_edges = members.links_to(groups, edges).persist()
    group_edges = groups.links_to(members, edges).persist()
    uniform_score = 1 / max(members.count, 1)
    scores = members.nodes.withColumn("score", lit(uniform_score))
    try:
        for iteration in range(1, num_iterations + 1):
            contributions = groups.spread(
                members.spread(scores, member_edges, groups), group_edges, members
            )
            scores = contributions.withColumn(
                "score", (1 - damping) * uniform_score + damping * col("score")
            )
            if iteration % _STEPS_PER_PLAN == 0 or iteration == num_iterations:
                scores = materialize(scores)
    finally:
        _unpersist_all([member_edges, group_edges])
    member_scores = members.nodes.join(
        scores.select(members.number, "score"), members.number
    )
    return member_scores.select(
        "member", col(members.degree).alias("groups"), col("score").alias("influence")
    )


def _index_links(
    memberships: DataFrame, members: "_Side", groups: "_Side"
) -> DataFrame:
    edges = skew_join(
        skew_join(memberships, members.nodes, ["member"]), groups.nodes, ["group"]
    )
    return materialize(edges.drop("member", "group"))


def _unpersist_all(dfs: list[DataFrame]) -> None:
    for df in dfs:
        df.unpersist()


class _Side:
    """One side of the bipartite graph (members or groups), with surrogate IDs so iterations join on integers."""

    def __init__(self, memberships: DataFrame, name: str, links_per_part: int):
        self.number = f"{name}_number"
        self.degree = f"{name}_degree"
        nodes = (
            memberships.groupBy(name)
            .agg(F.count("*").alias(self.degree))
            .sortWithinPartitions(name)
        )
        self.nodes, metrics = materialize_measured(
            nodes.withColumn(self.number, monotonically_increasing_id()),
            count=F.count("*"),
            links=F.sum(self.degree),
            top=F.max(self.degree),
        )
        self.count = metrics["count"]
        self.links = metrics["links"] or 0
        self._parts = ceil(col(self.degree) / links_per_part)
        self._keys = (
            [self.number, "part"]
            if (metrics["top"] or 0) > links_per_part
            else [self.number]
        )

    def links_to(self, other: "_Side", edges: DataFrame) -> DataFrame:
        """Repartition the edges by their endpoint on this side, salting high-degree nodes."""
        salted_edges = edges.withColumn(
            "part", pmod(xxhash64(other.number), self._parts)
        )
        return salted_edges.select(*self._keys, other.number, other.degree).repartition(
            *self._keys
        )

    def spread(self, scores: DataFrame, edges: DataFrame, other: "_Side") -> DataFrame:
        """Divide each node's score evenly across its edges and sum the contributions per destination node."""
        messages = self._along(scores, col("score") / col(self.degree), edges)
        return messages.groupBy(other.number).agg(
            F.count("*").alias(other.degree), F.sum("value").alias("score")
        )

    def pass_least(
        self, frontier: DataFrame, edges: DataFrame, other: "_Side"
    ) -> DataFrame:
        """Propagate ``source`` from the ``frontier`` to its neighbours, keeping the minimum per neighbour."""
        grouped_messages = self._along(frontier, col("source"), edges).groupBy(
            other.number
        )
        return grouped_messages.agg(
            F.max(other.degree).alias(other.degree), F.min("value").alias("source")
        )

    def _along(self, nodes: DataFrame, value: Column, edges: DataFrame) -> DataFrame:
        """Join each node's ``value`` to its edges without reshuffling the edges."""
        if "part" in self._keys:
            nodes = nodes.withColumn("part", explode(sequence(lit(0), self._parts - 1)))
        return edges.join(
            nodes.select(*self._keys, value.alias("value")).hint("shuffle_hash"),
            self._keys,
        )
