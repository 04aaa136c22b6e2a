"""Split documents into training sequences with power-of-two lengths.

A document of 2,048 + 512 + 8 tokens becomes three sequences. Sequences are bucketed by length, and each batch
is sampled from one bucket. Sequences need no padding and never cross a document boundary, and no tokens are
dropped (Pouransari et al., "Dataset decomposition", 2024).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, col, pmod, row_number, xxhash64

from fundstrata.llm.buffers import Ragged, lengths_to_offsets, text_bytes
from fundstrata.llm.relational import select_id_and_text, unique_column_name
from fundstrata.llm.tasks import map_chunks, cache_per_worker
from fundstrata.llm.word_encoder import CHUNK_BYTES, WordEncoder

MAX_LENGTH = 2048
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_MAX_BUCKETS = 32


def power_of_two_lengths(token_counts: np.ndarray, max_length: int) -> Ragged:
    """Decompose each token count into descending powers of two, capped at ``max_length``. Only the cap can repeat."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = token_counts[:, None] // powers
    counts[:, 1:] %= 2
    return Ragged(
        np.repeat(np.tile(powers, len(token_counts)), counts.ravel()),
        lengths_to_offsets(counts.sum(axis=1)),
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, eos_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize each full document, append ``eos_id``, and split the token ids into sequences, longest first.

    Each output row has doc_id, the ``start`` offset within the document's ``doc_tokens`` tokens, ``length``, and
    ``ids`` encoded as little-endian uint32. Null or empty text yields one sequence containing only ``eos_id``.
    Duplicate rows and null ids are processed normally. Other columns are ignored; empty input yields no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    get_encoder = cache_per_worker(docs.sparkSession, WordEncoder, tokenizer_json)

    def split_chunk(chunk: pa.RecordBatch) -> list:
        encoded = get_encoder().encode(text_bytes(chunk["text"]))
        ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype("<u4")
        token_counts = encoded.lengths + 1
        lengths = power_of_two_lengths(token_counts, max_length)
        doc_index = np.repeat(np.arange(len(token_counts)), lengths.lengths)
        sequences = Ragged(ids, lengths_to_offsets(lengths.values))
        starts = sequences.offsets[:-1] - lengths_to_offsets(token_counts)[doc_index]
        return [
            chunk["doc_id"].take(doc_index),
            starts,
            lengths.values,
            token_counts[doc_index],
            sequences.to_binary(),
        ]

    return map_chunks(select_id_and_text(docs), split_chunk, PIECE_SCHEMA, CHUNK_BYTES)


def bucket_pieces(sequences_df: DataFrame, blocks: int = 2**16) -> DataFrame:
    """Add a unique ``sequence_id`` that randomly orders each length bucket. Other columns are preserved.

    Each bucket is hash-partitioned into ``blocks`` that are numbered independently, so no task holds a whole
    bucket and no upfront count is needed. The hash includes the token ids to avoid skew from duplicate or null
    doc_ids. Sequence ids are deterministic but not contiguous.
    """
    # Store the hash in its own column so the token ids are shuffled only if the caller selects them.
    hash_col = unique_column_name(sequences_df, "draw")
    hashed_df = sequences_df.withColumn(hash_col, xxhash64("doc_id", "start", "ids"))
    block = bit_count(col("length") - 1) * blocks + pmod(hash_col, blocks)
    rank = row_number().over(
        Window.partitionBy(block).orderBy(hash_col, "doc_id", "start", "doc_tokens")
    )
    return hashed_df.withColumn(
        "sequence_id", (rank.cast("long") - 1) * (_MAX_BUCKETS * blocks) + block
    ).drop(hash_col)


def write_buckets(
    docs: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    path: str,
    max_length: int = MAX_LENGTH,
) -> None:
    """Write all sequences and their ids as Parquet, partitioned by length. ``path`` must not already exist."""
    bucket_pieces(
        tokenize_and_split(docs, tokenizer_json, eos_id, max_length)
    ).write.partitionBy("length").parquet(path)
