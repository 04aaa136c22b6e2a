"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from fundstrata.operators.frames import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "ÉTÉ été İstanbul ΟΔΟΣ é ́x",
    "no\xa0break here \x85 \x1c x 　 y",
    "nul\x00inside \x00",
    "😀 日本語のテキスト 👩‍👩‍👧",
    "it's  they'll   go \n\n  12345 <|endoftext|> end  ",
    "x" * 5_000,
]

# Column names that operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "score kept key row version words block before repeats filter_word filter_bits node count held_out "
    "prediction spans ids length start shard slot component_id n_words example"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that must not affect any operator."""
    extra_cols = (f"'extra' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    return local_frame(spark, rows, schema).repartition(3).selectExpr("*", *extra_cols)


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random lowercase words that are unlikely to repeat."""
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]
