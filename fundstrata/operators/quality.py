"""Not-null key validation, column selection and schema enforcement."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fundstrata.functions.names import quote_identifiers, column
from fundstrata.functions.parsing import parse_as


def key_rule_name(key: str) -> str:
    """Return the name under which a key column's not-null rule is reported."""
    return key.lower().replace(" ", "_") + "_not_null"


def has_keys(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, (column(key).isNotNull() for key in keys))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column. Empty and blank strings are valid key values."""
    return df.filter(has_keys(keys))


def key_rule_failures(keys: Sequence[str]) -> list[Column]:
    """Build aggregates that count the rows failing each key rule and, as ``dropped_rows``, any rule."""
    failure_counts = [
        count_if(column(key).isNull()).alias(key_rule_name(key)) for key in keys
    ]
    return [*failure_counts, count_if(~has_keys(keys)).alias("dropped_rows")]


def count_key_failures(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Evaluate :func:`key_rule_failures` over ``df`` and return the counts."""
    return df.filter(~has_keys(keys)).agg(*key_rule_failures(keys)).first().asDict()


def key_rule_report(
    df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    names: Iterable[str] | None = None,
) -> DataFrame:
    """Report failed and passed row counts per group and key rule, with the group's dropped and kept totals.

    Rules are named after the key columns, or after their source column ``names`` if given.
    """
    rules = (
        struct(
            lit(key_rule_name(name)).alias("rule_name"),
            count_if(column(key).isNull()).alias("failed_rows"),
        )
        for key, name in zip(keys, names or keys, strict=True)
    )
    counts_df = df.groupBy(*group_cols).agg(
        count("*").alias("total"),
        count_if(~has_keys(keys)).alias("dropped_rows"),
        array(*rules).alias("rules"),
    )
    return counts_df.select("*", inline("rules")).select(
        *group_cols,
        "rule_name",
        "failed_rows",
        (col("total") - col("failed_rows")).alias("passed_rows"),
        "dropped_rows",
        (col("total") - col("dropped_rows")).alias("kept_rows"),
    )


def ensure_columns(df: DataFrame, names: Iterable[str], like: DataFrame) -> DataFrame:
    """Add any missing columns in ``names`` as nulls, using their data types from ``like``."""
    existing_cols = set(df.columns)
    missing_fields = [like.schema[name] for name in names if name not in existing_cols]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def select_columns(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the ``include`` columns (all by default) in the given order, omitting those in ``exclude``."""
    names = df.columns if include is None else dict.fromkeys(include)
    return df.selectExpr(
        *quote_identifiers(name for name in names if name not in exclude)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Cast columns to ``schema`` by name and split the rows into (accepted, rejected).

    Values that cannot be cast become null. A row is rejected if a non-nullable field ends up null;
    it keeps its original columns and lists those fields in ``failing_columns``.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    cast_exprs = {field.name: _cast_field(field, source_types) for field in schema}
    required_cols = [field.name for field in schema if not field.nullable]
    is_valid = reduce(
        operator.and_,
        (cast_exprs[name].isNotNull() for name in required_cols),
        lit(True),
    )
    failing_cols = array(
        *(when(cast_exprs[name].isNull(), name) for name in required_cols)
    ).cast("array<string>")
    accepted_df = df.filter(is_valid).select(
        *(expr.alias(name) for name, expr in cast_exprs.items())
    )
    return accepted_df, df.filter(~is_valid).withColumn(
        "failing_columns", array_compact(failing_cols)
    )


def _cast_field(field: StructField, source_types: Mapping) -> Column:
    if field.name not in source_types:
        return lit(None).cast(field.dataType)
    if source_types[field.name] == StringType():
        return parse_as(field.name, field.dataType)
    return column(field.name).try_cast(field.dataType)
