"""Text scoring with a context-tree weighting model of the corpus and a word-frequency baseline.

Both models reduce to a table of log probabilities, per byte n-gram or per word, and a text's score is a sum of
lookups. The table grows with the corpus and stays distributed. Only its most frequent entries, up to a fixed
limit, are broadcast. They cover most lookups, so only rare keys need a join.

N-grams and words share the table: an n-gram's key is its bytes, and a word's key is a negative 63-bit hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from fundstrata.llm.buffers import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    text_bytes,
    word_hashes,
)
from fundstrata.llm.context_tree import DEPTHS, gram_probabilities, grams
from fundstrata.llm.relational import text_or_empty
from fundstrata.llm.tasks import (
    iter_chunks,
    limit_batch_size,
    map_chunks,
    cache_per_worker,
)
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize

DEPTH = 4
BROADCAST_ENTRIES = 1_500_000
SMOOTHING = 0.1

_END_TOKEN = np.iinfo(np.int64).min
_COUNTS_PER_TASK = 1_500_000
_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = DEPTH,
    broadcast_entries: int = BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on all rows where ``training`` is true, and score the full text of every row.

    ASCII letters are lowercased. For each input row, the result contains its doc_id and:

    * ``held_out``: whether the row was excluded from training.
    * ``score``: log10 probability of its bytes and end marker, given ``depth`` bytes of context.
    * ``bits_per_byte``: the score as a code length, with the end marker counted as a byte.
    * ``n_tokens``, ``n_known``, ``train_tokens``: its word count plus one end token, how many of those tokens
      occur in the training data, and the total number of training tokens.
    * ``base_score``: log10 probability of its tokens under the smoothed unigram model.

    A null text is treated as empty, and a null ``training`` as false. Duplicate rows are each trained on and
    scored; ids may be null or duplicated. With no training data, a byte costs 8 bits. Other columns are
    ignored, and empty input gives empty output. ``broadcast_entries`` changes the plan but not the result.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]}.")
    is_held_out = ~coalesce(training, lit(False))
    texts_df = docs.select(
        col("doc_id").cast("long"), is_held_out.alias("held_out"), text_or_empty()
    )
    model_df, train_tokens = _fit(texts_df, depth)
    is_frequent = _frequency_cutoff_condition(model_df, broadcast_entries)
    partial_df = _look_up(texts_df, model_df.where(is_frequent), depth)
    # Materialize so that the row ids stay stable across task retries.
    partial_df = materialize(
        partial_df.withColumn("row", monotonically_increasing_id())
    )

    is_word = col("key") < 0
    rare_scores_df = (
        skew_join(
            partial_df.select("row", explode("rare").alias("key")),
            model_df.where(~is_frequent),
            ["key"],
        )
        .groupBy("row")
        .agg(
            count_if(is_word & (col("count") > 0)).alias("rare_n_known"),
            F.sum(when(is_word, col("log10_p"))).alias("rare_base_score"),
            F.sum(when(~is_word, col("log10_p"))).alias("rare_score"),
        )
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUM_COLUMNS
    }
    return (
        partial_df.join(rare_scores_df, "row", "left")
        .withColumns(totals)
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            (-col("score") / math.log10(2) / col("n_symbols")).alias("bits_per_byte"),
        )
    )


def _keys(texts: pa.Array, depth: int) -> tuple[Ragged, Ragged]:
    """Return the token keys and n-gram keys of each text."""
    lowered = text_bytes(pc.ascii_lower(texts))
    words = word_hashes(lowered)
    tokens = np.insert(
        words.values.view(np.int64) | _END_TOKEN, words.offsets[1:], _END_TOKEN
    )
    return Ragged(tokens, lengths_to_offsets(words.lengths + 1)), grams(lowered, depth)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (
        np.concatenate(column) for column in zip(*partial_counts, strict=True)
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def _count_keys(texts_df: DataFrame, depth: int) -> DataFrame:
    """Return (key, training count) for every key in any row, using bounded map-side aggregation before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for chunk in iter_chunks(batches, 2 << 20):
            for weight, mask in enumerate(
                (chunk["held_out"], pc.invert(chunk["held_out"]))
            ):
                for keys in _keys(chunk["text"].filter(mask), depth):
                    unique_keys, counts = np.unique(keys.values, return_counts=True)
                    partial_counts.append((unique_keys, counts * weight))
            if sum(len(keys) for keys, _ in partial_counts[1:]) > _COUNTS_PER_TASK:
                partial_counts = [_merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > _COUNTS_PER_TASK:
                    yield pa.record_batch(list(partial_counts.pop()), ["key", "count"])
        if partial_counts:
            yield pa.record_batch(list(_merge_counts(partial_counts)), ["key", "count"])

    limit_batch_size(texts_df.sparkSession)
    partial_df = texts_df.select("held_out", "text").mapInArrow(
        count_partition, "key long, count long"
    )
    return partial_df.groupBy("key").agg(F.sum("count").alias("count"))


def _fit(texts_df: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Fit both models and return their materialized (key, count, log10_p) table and the training token count."""
    counts_df = materialize(_count_keys(texts_df, depth))
    is_word = col("key") < 0
    train_tokens, vocab_size, n_distinct_grams = counts_df.agg(
        coalesce(F.sum(when(is_word, col("count"))), lit(0)),
        count_if(is_word & (col("count") > 0)),
        count_if(~is_word),
    ).first()
    frequency = (col("count") + SMOOTHING) / (
        train_tokens + SMOOTHING * (vocab_size + 1)
    )
    words_df = counts_df.where(is_word).withColumn("log10_p", log10(frequency))
    return (
        words_df.unionByName(
            materialize(
                gram_probabilities(counts_df.where(~is_word), depth, n_distinct_grams)
            )
        ),
        train_tokens,
    )


def _frequency_cutoff_condition(model_df: DataFrame, limit: int) -> Column:
    """Return a predicate on the binned count that selects the most frequent entries, up to ``limit``."""
    count_bin = floor(4 * log2(col("count") + 1))
    # Safe to collect: 64-bit counts fall into fewer than 256 bins.
    for bin_id, n_entries in sorted(
        model_df.groupBy(count_bin).agg(count("*")).collect(), reverse=True
    ):
        limit -= n_entries
        if limit < 0:
            return count_bin > bin_id
    return lit(True)


def _look_up(texts_df: DataFrame, frequent_df: DataFrame, depth: int) -> DataFrame:
    """Return each row's partial sums over ``frequent_df``, with its unmatched keys in the ``rare`` column."""

    def build_lookup(
        keys: np.ndarray, counts: np.ndarray, log10_p: np.ndarray
    ) -> tuple:
        # Missing keys get index -1, which selects the appended zeros.
        return pd.Index(keys), np.append(counts > 0, False), np.append(log10_p, 0)

    entries = frequent_df.select("key", "count", "log10_p").toArrow()
    get_lookup = cache_per_worker(
        texts_df.sparkSession,
        build_lookup,
        *(column.to_numpy() for column in entries.columns),
    )

    def score_chunk(chunk: pa.RecordBatch) -> list:
        index, is_known, log10_p = get_lookup()
        token_keys, gram_keys = all_keys = _keys(chunk["text"], depth)
        positions = [index.get_indexer(keys.values) for keys in all_keys]
        scores = [
            Ragged(log10_p[idx], keys.offsets).sums()
            for keys, idx in zip(all_keys, positions, strict=True)
        ]
        missing = [np.flatnonzero(idx < 0) for idx in positions]
        rare_keys = [
            Ragged(keys.values[idx], np.searchsorted(idx, keys.offsets)).to_lists()
            for keys, idx in zip(all_keys, missing, strict=True)
        ]
        n_known = Ragged(is_known[positions[0]], token_keys.offsets).sums()
        return [
            chunk["doc_id"],
            chunk["held_out"],
            token_keys.lengths,
            gram_keys.lengths,
            n_known,
            *scores,
            *rare_keys,
        ]

    schema = """doc_id long, held_out boolean, n_tokens long, n_symbols long, n_known long,
        base_score double, score double, rare array<long>, rare_grams array<long>"""
    return (
        map_chunks(texts_df, score_chunk, schema)
        .withColumn("rare", concat("rare", "rare_grams"))
        .drop("rare_grams")
    )
