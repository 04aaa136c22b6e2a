"""Column expressions and DataFrame helpers shared by the corpus operators, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    transform,
    xxhash64,
)

from fundstrata.functions.names import column

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_BLOOM_FILTER_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls as empty strings and malformed UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only doc_id and text to avoid name collisions with an operator's internal columns."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def split_by_ids(
    df: DataFrame, ids_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose integer ``key`` may be in ``ids_df`` and the rest.

    Only the first DataFrame then needs an exact join. Membership is tested with a 2**26-bit Bloom filter,
    broadcast as at most 2**20 rows. False positives increase as the filter fills, but there are no false negatives.
    """
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    key_value = column(key).cast("long")
    word_index = pmod(xxhash64(shiftright(key_value, 6)), _BLOOM_FILTER_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_value.bitwiseAND(63).cast("int")
    )
    bitmap_df = ids_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined_df = df.join(broadcast(bitmap_df), word_index == col(word_col), "left")
    might_match = coalesce(col(bits_col).bitwiseAND(bit_mask) != 0, lit(False))
    return joined_df.filter(might_match).drop(word_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(word_col, bits_col)
