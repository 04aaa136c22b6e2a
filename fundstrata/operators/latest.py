"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from fundstrata.functions.names import quote_identifiers, column


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit``: each map task emits at most ``n``
    rows per key, so hot keys are reduced before the shuffle.
    """
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "__rank").drop("__rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, sorting by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [column(c).desc() for c in order_by])
