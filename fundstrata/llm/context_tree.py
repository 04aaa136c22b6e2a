"""Context-tree weighting over binary-decomposed bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by its bit prefix, has a tree of
contexts: the last 0, 1, ... ``depth`` bytes. A node predicts using the Krichevsky-Trofimov (KT) estimate of its
counts. Its weighted probability is an equal mixture of that estimate and the product of its children's weighted
probabilities, which averages over every pruning of the tree.

Both terms depend only on counts, not on text order, so the trees are built from a table of n-gram counts.
An n-gram is a byte and the preceding ``depth`` bytes, packed into a little-endian integer. A node id is its
decision followed by its context, most recent byte first; dropping the last byte gives the parent id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, shiftright, xxhash64

from fundstrata.llm.buffers import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    sliding_byte_windows,
)
from fundstrata.llm.tasks import map_groups

# Sentinel byte that never occurs in UTF-8. It terminates each text and pads the context before its first byte.
BOUNDARY = 0xFF
DEPTHS = range(2, 7)

_SPLIT_DEPTH = 2
_GRAMS_PER_GROUP = 200_000


def grams(texts: Ragged, depth: int) -> Ragged:
    """Return each text's n-grams: one per byte, plus one for the end-of-text marker."""
    padded = np.insert(
        texts.values,
        np.append(np.repeat(texts.offsets[:-1], depth), texts.offsets[1:]),
        BOUNDARY,
    )
    # Exclude the trailing windows of each padded text, which would overlap the next text.
    is_gram = np.ones(len(padded), bool)
    is_gram[
        concat_ranges(
            lengths_to_offsets(texts.lengths + depth + 1)[1:] - depth,
            np.full(len(texts), depth),
        )
    ] = False
    values = (sliding_byte_windows(padded) & (1 << 8 * (depth + 1)) - 1)[is_gram]
    return Ragged(values.view(np.int64), lengths_to_offsets(texts.lengths + 1))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]


@dataclass(frozen=True)
class _Level:
    """Nodes at one depth, with bit counts and their children's summed log weighted probabilities (None at leaves)."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's log weighted probability and the posterior probability that it is a leaf."""
        log_kt = (
            _log_gamma(self.zeros + 0.5)
            + _log_gamma(self.ones + 0.5)
            - _log_gamma(self.zeros + self.ones + 1)
        )
        log_kt -= math.log(math.pi)
        if self.log_children is None:
            return log_kt, np.ones(len(log_kt))
        log_total = np.logaddexp(log_kt, self.log_children)
        return log_total - math.log(2), np.exp(log_kt - log_total)


def _aggregate_nodes(
    nodes: np.ndarray, *stats: np.ndarray | None
) -> tuple[_Level, np.ndarray]:
    """Sum ``stats`` by node id, returning the resulting level and each input row's index in it."""
    distinct, inverse = np.unique(nodes, return_inverse=True)
    return (
        _Level(
            distinct,
            *(
                None if values is None else np.bincount(inverse, values)
                for values in stats
            ),
        ),
        inverse,
    )


def _mix_along_paths(
    level: _Level, indices: np.ndarray, bits: np.ndarray, num_levels: int
) -> tuple[np.ndarray, np.ndarray, _Level]:
    """Mix the estimates for ``bits`` bottom-up over ``num_levels`` levels, starting from the nodes at ``indices``.

    Returns the mixtures, the residual weight for deeper nodes, and the parent of the last level processed.
    """
    mixture = np.zeros(len(indices))
    residual = np.ones(len(indices))
    for _ in range(num_levels):
        log_weighted, leaf_posterior = level.weigh()
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        weight = leaf_posterior[indices]
        mixture = (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * mixture
        )
        residual *= 1 - weight
        level, parent_indices = _aggregate_nodes(
            level.nodes >> 8, level.zeros, level.ones, log_weighted
        )
        indices = parent_indices[indices]
    return mixture, residual, level


def _evaluate_subtrees(
    group: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _Level]]:
    """Yield, per bit position, each n-gram's (depth-1 node, bit) index, its subtree mixture, and the depth-1 nodes."""
    keys = group["key"].to_numpy()
    counts = group["count"].to_numpy()
    symbols = 0x100 | keys >> 8 * depth
    contexts = keys & (1 << 8 * depth) - 1
    for shift in range(8):
        bits = symbols >> shift & 1
        leaves = symbols >> shift + 1 << 8 * depth | contexts
        level, indices = _aggregate_nodes(
            leaves, counts * (1 - bits), counts * bits, None
        )
        mixture, _, upper_level = _mix_along_paths(
            level, indices, bits, depth - _SPLIT_DEPTH + 1
        )
        yield 2 * (leaves >> 8 * (depth - 1)) + bits, mixture, upper_level


def gram_probabilities(counts: DataFrame, depth: int, distinct_grams: int) -> DataFrame:
    """Return (key, count, log10_p), estimating each n-gram's P(last byte | context) from all ``counts``.

    N-grams with count 0 are scored but do not affect the model. Subtrees rooted at two bytes of context are
    independent and are evaluated in separate tasks; each has at most 256 ** (depth - 1) n-grams, regardless of
    context frequency. Only their aggregates, at most 65,280 nodes, are collected and combined on the driver.
    """
    num_groups = max(
        counts.sparkSession.sparkContext.defaultParallelism * 2,
        distinct_grams // _GRAMS_PER_GROUP,
    )
    subtree_key = shiftright("key", 8 * (depth - _SPLIT_DEPTH)).bitwiseAND(0xFFFF)
    grouped = counts.withColumn(
        "group", pmod(xxhash64(subtree_key), num_groups)
    ).groupBy("group")

    def aggregate_subtrees(group: pa.RecordBatch) -> list:
        level_columns = [
            vars(upper_level).values()
            for _, _, upper_level in _evaluate_subtrees(group, depth)
        ]
        return [np.concatenate(column) for column in zip(*level_columns, strict=True)]

    partials_df = map_groups(
        grouped,
        aggregate_subtrees,
        "node long, zeros double, ones double, log_children double",
    )
    totals = (
        partials_df.groupBy("node")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("node")
    )
    upper_level = _Level(*(column.to_numpy() for column in totals.columns))
    upper_mix = np.zeros(2 << 16)
    subtree_weight = np.zeros(2 << 16)
    for bit in (0, 1):
        mixture, residual, _ = _mix_along_paths(
            upper_level,
            np.arange(totals.num_rows),
            np.full(totals.num_rows, bit),
            _SPLIT_DEPTH,
        )
        (
            upper_mix[2 * upper_level.nodes + bit],
            subtree_weight[2 * upper_level.nodes + bit],
        ) = (mixture, residual)

    def score_grams(group: pa.RecordBatch) -> list:
        log10_p = sum(
            np.log10(upper_mix[idx] + subtree_weight[idx] * mix)
            for idx, mix, _ in _evaluate_subtrees(group, depth)
        )
        return [group["key"], group["count"], log10_p]

    return map_groups(grouped, score_grams, "key long, count long, log10_p double")
