"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are found by hash. Distinct lines go through a deletion-neighbourhood join: each emits its
variants as hashed join keys, and matches are verified by word-level edit distance. All lines that share a key are
within the edit limit of each other, so each only needs to be compared with one earlier line.

A line's variants are larger than its text, so a cheap prefilter runs first: a line that shares no class hash
with any other line provably has no near-duplicate, and emits no variants.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fundstrata.functions.names import column
from fundstrata.llm.buffers import Ragged, run_start_mask, text_bytes, word_hashes
from fundstrata.llm.edit_variants import (
    class_hashes,
    sequence_hashes,
    variant_keys,
    is_within_edit_distance,
)
from fundstrata.llm.relational import (
    WORD_CHARACTER,
    let,
    split_by_ids,
    text_or_empty,
    unique_column_name,
)
from fundstrata.llm.tasks import map_chunks
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize

MAX_EDITS = 1
MIN_WORDS = 8

# Sort key for lines. The version is a hash of the text and distinguishes rows that share an id.
_LINE_KEY = ["doc_id", "version", "line_no"]
_LINE_KEY_SCHEMA = "doc_id long, version int, line_no int"


def find_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return (doc_id, version, line_no, is_exact) for every duplicate of an earlier line; line_no is zero-based.

    Lines end at a line feed and are compared as word sequences, so whitespace is ignored and a line without
    words is never a duplicate. Two lines match if they are equal, or if both have at least ``min_words`` words
    and differ by at most ``max_edits`` word insertions, deletions or substitutions. The earlier line, ordered by
    doc_id and then line number, counts as a match even if it is itself a duplicate.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative.")
    texts_df = docs.select(*_document_key(), text_or_empty())
    class_cols = [f"class{i}" for i in range(2 * max_edits + 1)]
    lines_df = materialize(_hash_lines(texts_df, class_cols, max_edits, min_words))
    distinct_df = materialize(
        lines_df.groupBy("words", *class_cols, "is_long").agg(
            F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("copies")
        )
    )
    join_keys = ["words", class_cols[0]]
    duplicates_df = skew_join(
        lines_df,
        distinct_df.filter("copies > 1").select(*join_keys, "first"),
        join_keys,
    )
    exact_df = duplicates_df.filter(struct(*_LINE_KEY) != col("first")).select(
        *_LINE_KEY, lit(True).alias("is_exact")
    )
    if not max_edits:
        return exact_df
    candidates_df = _materialize_phase(
        _with_line_text(
            _find_candidate_lines(distinct_df.filter("is_long"), class_cols), texts_df
        )
    )
    return exact_df.union(
        _materialize_phase(
            _find_near_duplicate_lines(candidates_df, max_edits)
        ).withColumn("is_exact", lit(False))
    )


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return (doc_id, text, n_exact, n_near) for every input row: the deduplicated text and removed line counts.

    See :func:`find_repeated_lines` for the matching rules. Other lines are unchanged, and a null text stays null.
    Rows with the same id and text are treated as one document and get the same result. Rows that share only the
    id are ordered by text hash, and null ids sort last. Other columns are ignored, and empty input gives empty
    output.
    """
    deduped_df, duplicates = _strip_repeated_lines(
        docs.select("doc_id", "text"), max_edits, min_words
    )
    counts = [
        coalesce(duplicates[name], lit(0)).alias(name) for name in ("n_exact", "n_near")
    ]
    return deduped_df.select("doc_id", "text", *counts)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove lines as in :func:`deduplicate_lines`, keeping all columns and dropping rows that lose all their words."""
    deduped_df, duplicates = _strip_repeated_lines(docs, max_edits, min_words)
    return deduped_df.filter(
        duplicates.isNull() | col("text").rlike(WORD_CHARACTER)
    ).select(*map(column, docs.columns))


def _materialize_phase(df: DataFrame) -> DataFrame:
    """Materialize a phase's result and trigger a JVM GC, since Spark only frees earlier shuffle files on GC."""
    materialized_df = materialize(df)
    materialized_df.sparkSession._jvm.System.gc()
    return materialized_df


def _document_key() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_id"),
        F.hash("text").alias("version"),
    ]


def _strip_repeated_lines(
    docs: DataFrame, max_edits: int, min_words: int
) -> tuple[DataFrame, Column]:
    """Return the rows with duplicate lines removed, and a struct column describing those lines (null if none)."""
    summary_name = unique_column_name(docs, "repeats")
    summaries_df = (
        find_repeated_lines(docs, max_edits, min_words)
        .groupBy("doc_id", "version")
        .agg(
            collect_set("line_no").alias("lines"),
            size(collect_set(when(col("is_exact"), col("line_no"))))
            .cast("long")
            .alias("n_exact"),
        )
        .withColumn("n_near", size("lines") - col("n_exact"))
        .select(struct("*").alias(summary_name))
    )
    duplicates, (doc_id, version) = col(summary_name), _document_key()
    joined_df = docs.join(
        _materialize_phase(summaries_df),
        (doc_id == duplicates["doc_id"]) & (version == duplicates["version"]),
        "left",
    )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = array_except(
            sequence(lit(0), size(lines) - 1), duplicates["lines"]
        )
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    text = when(duplicates.isNull(), col("text")).otherwise(
        let(split("text", "\n"), rebuild_text)
    )
    return joined_df.withColumn("text", text), duplicates


def _hash_lines(
    texts_df: DataFrame, class_cols: list[str], max_edits: int, min_words: int
) -> DataFrame:
    """Return the line key, ``words`` hash, class hashes and ``is_long`` flag of each line that contains a word."""

    def hash_chunk(chunk: pa.RecordBatch) -> list:
        doc_bytes = text_bytes(chunk["text"])
        line_offsets = np.union1d(
            doc_bytes.offsets, np.flatnonzero(doc_bytes.values == ord("\n")) + 1
        )
        lines = word_hashes(Ragged(doc_bytes.values, line_offsets))
        non_empty = np.flatnonzero(lines.lengths)
        doc_indices = (
            np.searchsorted(doc_bytes.offsets, line_offsets[non_empty], "right") - 1
        )
        line_no = (
            non_empty - np.searchsorted(line_offsets, doc_bytes.offsets)[doc_indices]
        )
        features = [
            sequence_hashes(lines),
            *class_hashes(lines, max_edits),
            lines.lengths >= min_words,
        ]
        return [
            chunk["doc_id"].take(doc_indices),
            chunk["version"].take(doc_indices),
            line_no,
            *(feature[non_empty] for feature in features),
        ]

    hash_schema = ", ".join(f"{name} long" for name in ["words", *class_cols])
    return map_chunks(
        texts_df, hash_chunk, f"{_LINE_KEY_SCHEMA}, {hash_schema}, is_long boolean"
    )


def _find_candidate_lines(distinct_df: DataFrame, class_cols: list[str]) -> DataFrame:
    """Return the keys of the distinct lines that share a class hash with another line."""
    exploded_df = distinct_df.select(
        explode(array(*class_cols)).alias("key"), "first.*"
    )
    shared_hashes_df = (
        exploded_df.groupBy("key").count().filter("count > 1").select("key")
    )
    return skew_join(exploded_df, shared_hashes_df, ["key"], "left_semi").select(
        *_LINE_KEY
    )


def _with_line_text(line_keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return each distinct line key with its text in a ``line`` column."""
    line_numbers_df = materialize(
        line_keys_df.groupBy("doc_id", "version").agg(
            collect_set("line_no").alias("numbers")
        )
    )
    prefiltered_df, _ = split_by_ids(texts_df, line_numbers_df)

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("line")
            ),
        )

    matched_df = prefiltered_df.dropDuplicates(["doc_id", "version"]).join(
        line_numbers_df, ["doc_id", "version"]
    )
    return matched_df.select(
        "doc_id", "version", inline(let(split("text", "\n"), select_lines))
    )


def _find_near_duplicate_lines(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of the lines within ``max_edits`` word edits of an earlier line."""

    def emit_variants(chunk: pa.RecordBatch) -> list:
        """Emit each variant with its line key and, if the chunk has one, the previous line with that variant."""
        chunk = chunk.sort_by([(name, "ascending") for name in _LINE_KEY])
        line_indices, keys = variant_keys(
            word_hashes(text_bytes(chunk["line"])), max_edits
        )
        order = np.argsort(keys, kind="stable")
        line_indices = line_indices[order]
        keys = keys[order]
        is_first = run_start_mask(keys)
        line_keys = chunk.select(_LINE_KEY)
        earlier = line_keys.to_struct_array().take(
            pa.array(np.roll(line_indices, 1), mask=is_first)
        )
        return [keys, *line_keys.take(line_indices).columns, earlier]

    line_key = struct(*_LINE_KEY)
    variants_df = map_chunks(
        lines_df,
        emit_variants,
        f"key long, {_LINE_KEY_SCHEMA}, earlier struct<{_LINE_KEY_SCHEMA}>",
    )
    # Salt variants already matched in their chunk, so a hot key's window partition gets only one row per chunk.
    partition_key = when(col("earlier").isNull(), col("key")).otherwise(
        xxhash64("key", *_LINE_KEY)
    )
    earlier = coalesce(
        "earlier", lag(line_key).over(Window.partitionBy("key").orderBy(*_LINE_KEY))
    )
    pairs_df = variants_df.withColumn("key", partition_key).select(
        line_key.alias("later"), earlier.alias("earlier")
    )
    pairs_df = pairs_df.filter(col("earlier") < col("later")).distinct()
    for side in ("later", "earlier"):
        line_text_df = lines_df.select(
            line_key.cast(pairs_df.schema[side].dataType).alias(side),
            col("line").alias(f"{side}_line"),
        )
        pairs_df = skew_join(pairs_df, line_text_df, [side])

    def verify_pairs(chunk: pa.RecordBatch) -> list:
        sides = (
            chunk[name].cast(pa.large_binary()).to_pylist()
            for name in ("later_line", "earlier_line")
        )
        is_match = [
            is_within_edit_distance(left.split(), right.split(), max_edits)
            for left, right in zip(*sides, strict=True)
        ]
        return chunk["later"].filter(is_match).flatten()

    return map_chunks(pairs_df.drop("earlier"), verify_pairs, _LINE_KEY_SCHEMA)
