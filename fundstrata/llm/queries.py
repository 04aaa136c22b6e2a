"""Queries that run each corpus operator with production settings on the full tables in a data directory.

When an operator's output is as large as the corpus (e.g. token ids), the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from fundstrata.llm.byte_bpe import encode_texts
from fundstrata.llm.impact_search import build_index, quantise_vectors, search
from fundstrata.llm.language_id import (
    LanguageIdentifier,
    fit_identifier,
    identify_languages,
)
from fundstrata.llm.line_dedup import deduplicate_lines
from fundstrata.llm.lm_scoring import score_texts
from fundstrata.llm.near_dedup import find_near_duplicates
from fundstrata.llm.packing import bucket_pieces, tokenize_and_split
from fundstrata.llm.quality_cascade import evaluate_quality
from fundstrata.llm.quality_rules import REPEATED_PASSAGES, TOO_SHORT
from fundstrata.llm.secret_scan import STRONG_KINDS, scan_secrets
from fundstrata.llm.sharding import ShardTree, assign_shards
from fundstrata.llm.word_encoder import read_definition
from fundstrata.sources.files import Folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARDS = ShardTree.uniform(regions=2, racks_per_region=2, shards_per_rack=4)

_SMALL_BYTES_PER_CORE = 8 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns doc_id, text, lang, source and n_chars.

    A small corpus with few files is repartitioned, since it would otherwise be processed by only one or two tasks.
    """
    path = f"{data_dir}/documents.parquet"
    cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    needs_repartition = (
        len(docs.inputFiles()) < cores
        and Folder(spark, path).size() < cores * _SMALL_BYTES_PER_CORE
    )
    return docs.repartition(cores) if needs_repartition else docs


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability with a context-tree model trained on 90% of the corpus."""
    return score_texts(read_documents(spark, data_dir), training=~_in_fold(0, 10))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that match an earlier line exactly or differ from it by one word."""
    return deduplicate_lines(read_documents(spark, data_dir))


def train_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on 75% of the documents, holding out the rest for testing."""
    return fit_identifier(docs.filter(~_in_fold(2, 4)))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, calibrated probability and low-confidence flag."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(docs, train_language_identifier(docs))
    return predictions_df.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    encoded_df = encode_texts(
        read_documents(spark, data_dir),
        read_definition(BYTE_TOKENIZER),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("bytes", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by inner product for every 100th embedding, excluding self-matches."""
    vectors = quantise_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_quality(read_documents(spark, data_dir), report=metrics)
    base_failed = TOO_SHORT.fails(evaluated_df) | REPEATED_PASSAGES.fails(evaluated_df)
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 16 shards, and its shard after scaling out to 17."""
    content = coalesce("text", lit("")).cast("binary")
    entries_df = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    expanded_tree = SHARDS.grown("region0", "rack0")
    return assign_shards(entries_df, SHARDS).withColumn(
        "grown_shard", expanded_tree.locate(col("doc_id"))
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Convert documents to sequences of token ``ids``, each with a checksum.

    Each sequence holds a single segment of one document, so ``offset`` is always 0.
    """
    sequences_df = tokenize_and_split(
        docs, read_definition(WORD_TOKENIZER), END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))
    bucketed_df = bucket_pieces(sequences_df).withColumn("offset", lit(0).cast("long"))
    return bucketed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into unpadded sequences of 1, 2, 4, ... 2,048 tokens and return their metadata."""
    return training_sequences(read_documents(spark, data_dir)).drop("ids")
