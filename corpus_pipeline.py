"""Corpus preprocessing pipeline: language filtering, line and near-duplicate removal, secret redaction, packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, including extra ones, and keep ``n_chars`` in sync with the text. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fundstrata.llm.language_id import drop_unidentified
from fundstrata.llm.line_dedup import drop_repeated_lines
from fundstrata.llm.near_dedup import drop_near_duplicates
from fundstrata.llm.queries import (
    train_language_identifier,
    read_documents,
    training_sequences,
)
from fundstrata.llm.secret_scan import redact_secrets
from fundstrata.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a language identifier trained on ``lang``, including null or letterless texts."""
    return drop_unidentified(docs, train_language_identifier(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line and drop documents that lose all their words. Null texts are kept."""
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and associated credential parts. All rows are kept, and null texts remain null."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token IDs per training sequence. A null or empty text yields an EOS-only sequence."""
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
