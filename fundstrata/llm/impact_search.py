"""Exact top-k inner-product search on an impact-ordered index, evaluated score-at-a-time.

Vectors are quantised to integers and hash-partitioned into shards of bounded size. Within a shard, each dimension's
postings are grouped into segments of equal impact (the leading bits of their value). A query processes segments
across all dimensions by descending contribution and adds them to per-vector accumulators (Anh and Moffat, 2006).

The unread segments and discarded bits bound how much an accumulator can still change. The scan terminates early only
when those bounds exclude all but a few candidates from the top k. These candidates are then rescored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from fundstrata.llm.buffers import Ragged, list_values, concat_ranges, run_start_mask
from fundstrata.llm.tasks import map_chunks, map_groups
from fundstrata.operators.latest import top_per_key
from fundstrata.session import materialize

SCALE = 1024
SHARD_VECTORS = 8_192
BLOCK_QUERIES = 256
LANE_BLOCKS = 128

_IMPACT_BITS = 7
# Prune after reading these fractions of a query's postings; stop if at most _RESCORE_FRACTION of the vectors remain.
_PRUNING_CHECKPOINTS = (0.6, 0.75, 0.85, 0.95, 1.0)
_RESCORE_FRACTION = 0.1

_INDEX_SCHEMA = """shard int, ids array<long>, step long, dimensions array<int>, impacts array<int>,
    starts array<long>, postings array<int>, components array<long>"""


def quantise_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return (vec_id, components), quantising each element x of ``embedding`` to floor(scale * x).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors whose norm
    is large enough that their scores could overflow 64 bits.
    """
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    # An invalid component makes this null or non-finite, so the row fails the bound check.
    sq_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid_df = vectors.filter(col("vec_id").isNotNull() & (sq_norm_bound < 9e18))
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("components"),
    )


def build_index(vectors: DataFrame, shard_size: int = SHARD_VECTORS) -> DataFrame:
    """Materialise an index of :func:`quantise_vectors` output, with one row per shard of about ``shard_size`` vectors.

    Input rows are deduplicated. Shorter vectors are zero-padded.
    """
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    sharded_df = vectors.distinct().withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards).cast("int")
    )
    return materialize(
        map_groups(sharded_df.groupBy("shard"), _index_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    block_queries: int = BLOCK_QUERIES,
    lane_blocks: int = LANE_BLOCKS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top ``k`` inner products of each :func:`quantise_vectors` query.

    Ranks start at 1, with ties broken by ascending id. Vectors with the query's own id are excluded. If several
    vectors share an id, their highest score is used. The result is empty if there are no queries or no vectors.

    Each block of about ``block_queries`` queries is joined to every shard. Up to ``lane_blocks`` blocks form a lane
    with its own replica of the index, so adding queries increases the number of tasks rather than their duration.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    num_lanes = math.ceil(num_blocks / lane_blocks)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks_df = (
        queries.distinct()
        .groupBy(pmod(xxhash64("vec_id"), num_blocks).cast("int").alias("block"))
        .agg(collect_list(struct("vec_id", "components")).alias("queries"))
    )
    probes_df = blocks_df.select(
        "queries",
        (col("block") % num_lanes).alias("lane"),
        _explode_range(num_shards).alias("shard"),
    )
    replicas_df = index.withColumn("lane", _explode_range(num_lanes))
    # Set the partition count explicitly because the data is small but expensive to process.
    keys = ["shard", "lane"]
    num_tasks = 2 * num_shards * num_lanes
    joined_df = probes_df.repartition(num_tasks, *keys).join(
        replicas_df.repartition(num_tasks, *keys).hint("merge"), keys
    )
    hits_df = map_chunks(
        joined_df,
        lambda chunk: _search_shard(chunk, k),
        "query_id long, vec_id long, score long",
        size=1,
    )
    ranked_df = top_per_key(hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _to_matrix(vectors: Ragged, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    padded = np.zeros((len(vectors), vectors.lengths.max(initial=width)), np.int64)
    padded[np.arange(padded.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return padded[:, :width]


def _index_shard(rows: pa.RecordBatch) -> list:
    rows = rows.sort_by("vec_id")
    vectors = list_values(rows["components"])
    matrix = _to_matrix(vectors, vectors.lengths.max())
    step = 1 << max(int(np.abs(matrix).max(initial=0)).bit_length() - _IMPACT_BITS, 0)
    rounded = (matrix + step // 2) // step
    dimensions, postings = np.nonzero(rounded.T)
    impacts = rounded[postings, dimensions]
    order = np.lexsort((-impacts, dimensions))
    dimensions = dimensions[order]
    impacts = impacts[order]
    starts = np.flatnonzero(run_start_mask(dimensions) | run_start_mask(impacts))
    segments = [
        dimensions[starts],
        impacts[starts],
        np.append(starts, len(order)),
        postings[order],
    ]
    ids, *list_columns = (
        pa.array([values])
        for values in (rows["vec_id"].to_numpy(), *segments, matrix.ravel())
    )
    return [rows["shard"][:1], ids, [step], *list_columns]


class IndexShard:
    """A shard loaded from one index row. Each component equals its impact times ``step``, to within half a step."""

    def __init__(self, row: pa.RecordBatch):
        (
            self.ids,
            self.dimensions,
            self.impacts,
            self.starts,
            self.postings,
            components,
        ) = (
            list_values(row[name]).values.astype(np.int64)
            for name in (
                "ids",
                "dimensions",
                "impacts",
                "starts",
                "postings",
                "components",
            )
        )
        self.step, self.sizes = row["step"][0].as_py(), np.diff(self.starts)
        self.matrix = components.reshape(len(self.ids), -1)
        self.repeated_ids = len(self.ids) - np.count_nonzero(run_start_mask(self.ids))

    def possible_members(self, query: np.ndarray, count: int) -> np.ndarray:
        """Return candidate row indices guaranteed to contain the top ``count`` rows, including ties."""
        if count >= len(self.ids):
            return np.arange(len(self.ids))
        contributions = query[self.dimensions] * (self.impacts * float(self.step))
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        cumulative_sizes = np.cumsum(self.sizes[order])
        # The extra margin accounts for floating-point rounding error in the sums.
        error_bound = float(np.abs(query).sum()) * (self.step // 2 + self.step * 1e-6)
        scores, start = np.zeros(len(self.ids)), 0
        for fraction in _PRUNING_CHECKPOINTS:
            stop = np.searchsorted(
                cumulative_sizes, fraction * cumulative_sizes.max(initial=0), "right"
            )
            segments = order[start:stop]
            unread = order[stop:]
            start = stop
            sizes = self.sizes[segments]
            rows = self.postings.take(concat_ranges(self.starts[segments], sizes))
            scores += np.bincount(
                rows, np.repeat(contributions[segments], sizes), len(scores)
            )

            # A vector has at most one posting per dimension.
            max_remaining = np.zeros(len(query))
            min_remaining = np.zeros(len(query))
            np.maximum.at(max_remaining, self.dimensions[unread], contributions[unread])
            np.minimum.at(min_remaining, self.dimensions[unread], contributions[unread])
            threshold = (
                np.partition(scores, -count)[-count] + min_remaining.sum() - error_bound
            )
            candidates = np.flatnonzero(
                scores + max_remaining.sum() + error_bound >= threshold
            )
            if len(candidates) <= max(count, _RESCORE_FRACTION * len(scores)):
                break
        return candidates

    def best(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact scores for enough rows to cover the shard's top ``k`` ids, excluding ``query_id``."""
        count = k + 1 + self.repeated_ids
        rows = self.possible_members(query, count)
        rows = rows[self.ids[rows] != query_id]
        scores = self.matrix[rows] @ query
        top_indices = np.argsort(-scores, kind="stable")[: count - 1]
        return self.ids[rows[top_indices]], scores[top_indices]


def _search_shard(chunk: pa.RecordBatch, k: int) -> list:
    shard = IndexShard(chunk)
    queries = chunk["queries"].flatten()
    query_ids = queries.field("vec_id").to_numpy()
    vectors = _to_matrix(
        list_values(queries.field("components")), shard.matrix.shape[1]
    )
    ids, scores = zip(
        *(shard.best(*query, k) for query in zip(query_ids, vectors, strict=True)),
        strict=True,
    )
    hit_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    hits = pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
    # Rows with the same id are co-located in one shard or block, so deduplicating locally is sufficient.
    return (
        hits.group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
        .columns
    )
