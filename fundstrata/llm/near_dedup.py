"""Near-duplicate document clustering with b-bit MinHash.

LSH banding generates candidates, packed signatures prune dissimilar pairs, and full shingle sets verify each edge.
The groups match those of an all-pairs comparison within each band bucket, without enumerating those pairs:

1. Documents with identical shingle sets are represented by the first of them.
2. Every bucket member is compared with the bucket's leader, its first document. This connects a group of
   near-duplicates of any size with one comparison per member.
3. Only buckets whose other members still span multiple groups can add edges. Members with too many unique shingles
   to match any other are pruned, which empties buckets that formed around shared boilerplate.
4. Remaining members outside the largest group are compared with all the others, in tiles of bounded size.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fundstrata.llm.buffers import Ragged, list_values, mix64
from fundstrata.llm.minhash import MinHash
from fundstrata.llm.relational import select_id_and_text, split_by_ids
from fundstrata.llm.tasks import map_chunks, map_groups
from fundstrata.operators.components import connected_components_by_min_node
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize

BLOCK_SHINGLES = 500_000

# Each document counts as at least this many shingles when sizing blocks, which also bounds documents per block.
_MIN_SHINGLES = 500
_FINGERPRINT_COLUMNS = ["n_shingles", "sum_hash", "mixed_hash"]


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every input row.

    ``component_id`` is the smallest doc_id in a connected component of near-duplicates, and that document is
    ``kept``. A text that is null or has no words matches nothing. Rows that share an id are treated as one document
    with the edges of all their texts. A row with a null id is not matched: it gets a null component and is kept.
    Other columns are ignored, and empty input gives empty output. ``block_shingles`` only affects task size.
    """
    texts = select_id_and_text(docs).withColumn("version", xxhash64("text"))
    sketches_df = materialize(_sketch(texts, minhash))
    valid_df = sketches_df.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    node = struct("doc_id", "version")
    distinct_df = materialize(
        valid_df.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min(node).alias("node"),
            count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("signature", "buckets")),
        )
    )
    exact_edges_df = skew_join(
        valid_df,
        distinct_df.where("copies > 1").select(*_FINGERPRINT_COLUMNS, "node"),
        _FINGERPRINT_COLUMNS,
    ).select(col("doc_id").alias("a"), col("node.doc_id").alias("b"))

    members_df = materialize(_shared_buckets(distinct_df))
    signatures_df = distinct_df.select("node", "n_shingles", "signature").join(
        members_df, "node", "left_semi"
    )
    prefiltered_df, _ = split_by_ids(texts, members_df.select("node.doc_id"))
    candidates_df = materialize(
        prefiltered_df.select(node.alias("node"), "text")
        .dropDuplicates(["node"])
        .join(signatures_df, "node")
    )

    groups = materialize(
        connected_components_by_min_node(
            _leader_links(members_df, candidates_df, minhash).union(exact_edges_df)
        )
    )
    pools_df = materialize(_unresolved_pools(members_df, groups))
    pools_df = materialize(
        pools_df.join(
            _drop_isolated_docs(
                candidates_df.join(pools_df, "node", "left_semi"), minhash
            ),
            "node",
        )
    )
    merges_df = connected_components_by_min_node(
        _pool_links(pools_df, minhash, block_shingles)
    )

    labelled_df = sketches_df.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    for labels_df in (groups, merges_df):
        labelled_df = _apply_component_labels(labelled_df, "component_id", labels_df)
    return labelled_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated. Rows known to be unaffected are not shuffled.
    """
    status_df = find_near_duplicates(docs, minhash).groupBy("doc_id", "kept").count()
    affected_df = materialize(status_df.where(~col("kept") | (col("count") > 1)))
    candidates_df, unaffected_df = split_by_ids(docs, affected_df)
    retained_df = candidates_df.join(
        affected_df.where(~col("kept")).select("doc_id"), "doc_id", "left_anti"
    )
    return unaffected_df.unionByName(retained_df.dropDuplicates(["doc_id", "text"]))


def _apply_component_labels(
    rows: DataFrame, name: str, labels_df: DataFrame
) -> DataFrame:
    """Replace the ids in column ``name`` with their component labels, leaving unmatched ids unchanged."""
    joined_df = skew_join(rows, labels_df.toDF(name, "label"), [name], "left")
    return joined_df.withColumn(name, coalesce("label", name)).drop("label")


def _sketch(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each text's 128-bit shingle set fingerprint, packed signature and LSH buckets."""

    def sketch_chunk(chunk: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(chunk["text"])
        fingerprint = [
            Ragged(values, sets.offsets).sums().view(np.int64)
            for values in (sets.values, mix64(sets.values))
        ]
        minima = minhash.minima(sets)
        list_cols = [
            pa.array(list(rows))
            for rows in (minhash.signatures(minima), minhash.band_keys(minima))
        ]
        return [
            chunk["doc_id"],
            chunk["version"],
            sets.lengths,
            *fingerprint,
            *list_cols,
        ]

    schema = """doc_id long, version long, n_shingles long, sum_hash long, mixed_hash long,
        signature array<long>, buckets array<long>"""
    return map_chunks(texts, sketch_chunk, schema)


def _shared_buckets(sketches_df: DataFrame) -> DataFrame:
    """Return (bucket, node, leader, size) for each member of a multi-member bucket. The leader is the smallest id."""
    members_df = sketches_df.select(explode("buckets").alias("bucket"), "node")
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node.doc_id").alias("leader"), count("*").alias("size")
    )
    return skew_join(members_df, buckets_df.where("size > 1"), ["bucket"])


def signature_mismatches(first: Column, second: Column, minhash: MinHash) -> Column:
    """Compute :meth:`MinHash.mismatches` as a Spark expression."""

    def count_mismatches(left: Column, right: Column) -> Column:
        diff_bits = left.bitwiseXOR(right)
        for step in range(minhash.bits.bit_length() - 1):
            diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
        return bit_count(diff_bits.bitwiseAND(lit(minhash.lowest_bits).cast("long")))

    return aggregate(
        zip_with(first, second, count_mismatches), lit(0), lambda acc, x: acc + x
    )


def _leader_links(
    members_df: DataFrame, candidates_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the verified edges (a, b) between bucket members and their leaders."""
    leaders_df = candidates_df.select(
        col("node.doc_id").alias("leader"),
        *(col(name).alias(f"leader_{name}") for name in candidates_df.columns),
    )
    pairs_df = (
        members_df.where(col("node.doc_id") != col("leader"))
        .select("node", "leader")
        .distinct()
    )
    pairs_df = skew_join(
        pairs_df,
        leaders_df.select("leader", "leader_node", "leader_signature"),
        ["leader"],
    )
    mismatches = signature_mismatches(
        col("signature"), col("leader_signature"), minhash
    )
    filtered_df = pairs_df.join(candidates_df, "node").where(
        minhash.is_promising(mismatches)
    )
    filtered_df = skew_join(
        filtered_df, leaders_df.select("leader_node", "leader_text"), ["leader_node"]
    )

    def verify_pairs(chunk: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(chunk["text"])
        leader_sets = minhash.shingle_sets(chunk["leader_text"])
        n_shared = np.array(
            [
                len(np.intersect1d(sets[i], leader_sets[i], assume_unique=True))
                for i in range(len(sets))
            ]
        )
        return (
            chunk.select(["doc_id", "leader"])
            .filter(minhash.are_alike(n_shared, sets.lengths, leader_sets.lengths))
            .columns
        )

    return map_chunks(
        filtered_df.select("node.doc_id", "leader", "text", "leader_text"),
        verify_pairs,
        "a long, b long",
    )


def _unresolved_pools(members_df: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (pool, node, group) for the buckets whose non-leader members span multiple groups.

    Buckets with the same largest group are merged into one pool, to avoid shuffling a text once per band.
    """
    non_leaders_df = members_df.where(
        (col("size") > 2) & (col("node.doc_id") != col("leader"))
    )
    non_leaders_df = _apply_component_labels(
        non_leaders_df.select("bucket", "node", col("node.doc_id").alias("group")),
        "group",
        groups,
    )
    unresolved_df = (
        non_leaders_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            min_by("group", struct(-col("count"), "group")).alias("pool"),
            count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    return (
        skew_join(non_leaders_df, unresolved_df, ["bucket"])
        .select("pool", "node", "group")
        .distinct()
    )


def _drop_isolated_docs(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Drop documents that share too few shingles with all the others combined to match any one of them."""

    def explode_shingles(chunk: pa.RecordBatch) -> list:
        sets = minhash.shingle_sets(chunk["text"])
        doc_indices = np.repeat(np.arange(len(sets)), sets.lengths)
        return [sets.values.view(np.int64), *chunk["node"].take(doc_indices).flatten()]

    shingles_df = map_chunks(
        docs.select("node", "text"),
        explode_shingles,
        "shingle long, doc_id long, version long",
    )
    unique_counts_df = (
        shingles_df.groupBy("shingle")
        .agg(
            count("*").alias("owners"),
            F.first("doc_id").alias("doc_id"),
            F.first("version").alias("version"),
        )
        .where("owners = 1")
        .groupBy(struct("doc_id", "version").alias("node"))
        .agg(count("*").alias("own"))
    )
    n_shared = col("n_shingles") - coalesce("own", lit(0))
    return (
        docs.join(unique_counts_df, "node", "left")
        .where(minhash.are_alike(n_shared, col("n_shingles"), n_shared))
        .drop("own")
    )


def _pool_links(
    pools_df: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return the edges (a, b) between the groups of each pool.

    Documents outside a pool's largest group are hashed into its first (outer) blocks, and the largest group into
    the remaining (inner) blocks. A tile is a pair of blocks, of which the first is an outer block.
    """
    in_largest_group = col("group") == col("pool")
    weight = greatest("n_shingles", lit(_MIN_SHINGLES))
    block_counts_df = pools_df.groupBy("pool").agg(
        ceil(F.sum(when(in_largest_group, 0).otherwise(weight)) / block_shingles).alias(
            "outer"
        ),
        ceil(F.sum(when(in_largest_group, weight).otherwise(0)) / block_shingles).alias(
            "inner"
        ),
    )
    node_hash = xxhash64("node")
    n_outer = col("outer")
    n_inner = col("inner")
    partner_blocks = sequence(
        lit(0), when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tiles_df = (
        skew_join(pools_df, block_counts_df.where(n_outer > 0), ["pool"])
        .withColumn(
            "block",
            when(in_largest_group, n_outer + pmod(node_hash, n_inner)).otherwise(
                pmod(node_hash, n_outer)
            ),
        )
        .select(
            "pool",
            "block",
            "group",
            "signature",
            "text",
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )
    return map_groups(
        tiles_df.groupBy("pool", "low", "high"),
        lambda tile: _tile_links(tile, minhash),
        "a long, b long",
    )


def _tile_links(tile: pa.RecordBatch, minhash: MinHash) -> list:
    """Return enough edges to connect the near-duplicates across a tile's two blocks, fewer than its document count."""
    signatures = list_values(tile["signature"]).values.reshape(tile.num_rows, -1)
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sets = minhash.shingle_sets(tile["text"])
    codes, vocabulary = pd.factorize(sets.values)
    sets, sizes, in_current_doc = (
        Ragged(codes, sets.offsets),
        sets.lengths,
        np.zeros(len(vocabulary), bool),
    )

    labels = groups.copy()
    high_rows = np.flatnonzero(blocks == high)
    for row in np.flatnonzero(blocks == low):
        candidates = high_rows[high_rows > row] if low == high else high_rows
        candidates = candidates[labels[candidates] != labels[row]]
        candidates = candidates[
            minhash.is_promising(
                minhash.mismatches(signatures[row], signatures[candidates])
            )
        ]
        if len(candidates):
            candidate_sets = sets.take(candidates)
            in_current_doc[sets[row]] = True
            n_shared = Ragged(
                in_current_doc[candidate_sets.values], candidate_sets.offsets
            ).sums()
            in_current_doc[sets[row]] = False
            labels_to_merge = labels[
                [
                    row,
                    *candidates[
                        minhash.are_alike(n_shared, sizes[row], sizes[candidates])
                    ],
                ]
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return list(np.unique(np.stack([groups, labels])[:, groups != labels], axis=1))
