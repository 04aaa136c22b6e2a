"""Assign rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score derived from a hash of the row's key, with its
weight as the rate. The lowest score wins, so children are selected in proportion to their weights. Sibling scores
are independent, so changing a weight only moves rows into or out of the subtrees whose weight changed.

Shards added later form a new generation, which is hashed independently at every level. Any row routed to that
generation therefore lands in one of its shards, and no rows move between existing shards.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from fundstrata.functions.names import column
from fundstrata.llm.relational import let, unique_column_name

_LEVELS = 3
_BLOCK_BITS = 10
_NODE_TYPE_TEMPLATE = "array<struct<name: string, weight: double, below: {}>>"
_TREE_TYPE = _NODE_TYPE_TEMPLATE.format(
    _NODE_TYPE_TEMPLATE.format(_NODE_TYPE_TEMPLATE.format("int"))
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree, which receives keys in proportion to its weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """A shard topology. A shard with weight 0 is drained and receives no rows."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive."
            )
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must differ.")

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, numbered from 0."""
        locations = product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls(
            tuple(
                Shard(n, f"region{region}", f"rack{rack}")
                for n, (region, rack, _) in enumerate(locations)
            )
        )

    def grown(
        self, region: str, rack: str, count: int = 1, weight: float = 1.0
    ) -> "ShardTree":
        """Return a copy with ``count`` shards added to a new or existing rack. Rows move only to the new shards."""
        next_id = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            (
                *self.shards,
                *(
                    Shard(next_id + n, region, rack, weight, generation)
                    for n in range(count)
                ),
            )
        )

    def reweighted(self, weights: dict[int, float]) -> "ShardTree":
        """Return a copy with updated ``weights``, keyed by shard number."""
        return ShardTree(
            tuple(
                replace(shard, weight=weights.get(shard.number, shard.weight))
                for shard in self.shards
            )
        )

    def locate(self, key: Column) -> Column:
        """Return the shard number for ``key``. Keys are hashed as strings, and null is a valid key."""
        topology = _build_nodes(
            [shard for shard in self.shards if shard.weight], level=1
        )

        def traverse(key_hash: Column) -> Column:
            subtree = from_json(lit(json.dumps(topology)), _TREE_TYPE)
            for _ in range(_LEVELS):
                subtree = let(
                    subtree, lambda children: _select_child(children, key_hash)["below"]
                )
            return subtree

        # Bind the key outside the lambdas: the optimizer can lose track of a column referenced only inside them.
        return let(xxhash64(key.cast("string")), traverse)


def _build_nodes(shards: Sequence[Shard], level: int) -> list[dict]:
    """Group ``shards`` into the nodes at ``level`` and recursively build each node's subtree."""
    shards_by_node = defaultdict(list)
    for shard in shards:
        shards_by_node[
            json.dumps(
                [shard.generation, *(shard.region, shard.rack, shard.number)[:level]]
            )
        ].append(shard)
    return [
        {
            "name": name,
            "weight": math.fsum(shard.weight for shard in node_shards),
            "below": (
                node_shards[0].number
                if level == _LEVELS
                else _build_nodes(node_shards, level + 1)
            ),
        }
        for name, node_shards in shards_by_node.items()
    ]


def _select_child(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column, index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["name"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-log(uniform) / child["weight"]).alias("time"), index.alias("index")
        )

    return children[array_min(transform(children, score_child))["index"]]


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, replacing existing columns with those names.

    Slots are contiguous from 0, in a deterministic pseudorandom order. Rows with duplicate or null keys share a
    shard but get distinct slots. For skewed keys, pass extra columns in ``spread_by`` to distribute their rows
    across tasks. Empty input yields no rows.
    """
    return _with_slots(
        df.withColumn("shard", tree.locate(column(key))), [key, *spread_by]
    )


def _with_slots(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Number the rows within each shard, ordered by a hash of ``key_cols``.

    The top hash bits partition each shard into independently numbered blocks, so only the per-block counts
    need to be processed in a single task.
    """
    block_col = unique_column_name(df, "block")
    offset_col = unique_column_name(df, "before")
    row_hash = xxhash64(*map(column, key_cols))
    blocked_df = df.withColumn(block_col, shiftright(row_hash, 64 - _BLOCK_BITS))
    offsets_df = (
        blocked_df.groupBy("shard", block_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(
            offset_col,
            F.sum(offset_col).over(Window.partitionBy("shard").orderBy(block_col))
            - col(offset_col),
        )
    )
    rank = row_number().over(
        Window.partitionBy("shard", block_col).orderBy(row_hash, *map(column, key_cols))
    )
    numbered_df = blocked_df.join(offsets_df, ["shard", block_col]).withColumn(
        "slot", col(offset_col) + rank - 1
    )
    return numbered_df.select(*map(column, df.drop("slot").columns), "slot")


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard, with multiple tasks writing each shard. ``path`` must not already exist."""
    assign_shards(df, tree, key).write.partitionBy("shard").parquet(path)
