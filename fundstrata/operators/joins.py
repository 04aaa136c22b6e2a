"""Equi-joins that handle skewed join keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fundstrata.functions.names import quote_identifiers, quote_identifier


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on the shared ``keys`` with a plan that lets adaptive query execution (AQE) split hot keys.

    Spark splits a skewed join partition only if both sides read directly from a shuffle and no
    downstream operator relies on the join's partitioning. Aggregating by the join key right before
    or after the join silently disables this optimization. Adding the key's hash to the join
    condition forces dedicated shuffles, which avoids both cases. AQE can still broadcast a side
    whose runtime size is small enough.
    """
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"Join key {key!r} must have the same type on both sides.")
    aliases = {key: f"__key{index}" for index, key in enumerate(keys)}
    # Seed from the right side's column names so consecutive joins on the same key do not share a shuffle either.
    seed = zlib.crc32(",".join(right.columns).encode())
    hash_match = f"xxhash64({seed}, {', '.join(quote_identifiers(keys))}) = xxhash64({seed}, {', '.join(aliases.values())})"
    key_matches = [
        f"{quote_identifier(key)} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in aliases.items()
    ]
    join_expr = expr(" AND ".join([hash_match, *key_matches]))
    joined = left.join(
        right.withColumnsRenamed(aliases),
        join_expr if condition is None else join_expr & condition,
        how,
    )
    return joined.drop(*aliases.values())


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left join that also handles right-side skew, which Spark splits only for inner joins."""
    unmatched_df = skew_join(
        left, right.select(*quote_identifiers(keys)).distinct(), keys, "left_anti"
    )
    return skew_join(left, right, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )
