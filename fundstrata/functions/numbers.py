"""Rounding, aggregation and null/NaN handling for monetary amounts and vendor metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, hll_sketch_agg, lit, log1p, when, xxhash64

from fundstrata.functions.names import column

MONEY_TOTAL_TYPE = "decimal(28,2)"
SKETCH_LOG_SIZE = 14


def round_money(amount: Column | str) -> Column:
    """Round to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(column(amount), 2)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of a decimal column, or 0 if it has no non-null values."""
    return zero_if_null(F.sum(column(amount))).cast(MONEY_TOTAL_TYPE)


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values, with a standard error below 1%.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    value = column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_LOG_SIZE)


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column(value)) < math.inf


def safe_log1p(value: Column | str) -> Column:
    """Compute ``ln(1 + x)``, treating null, negative and non-finite values as 0."""
    value = column(value)
    return when(is_finite(value) & (value > 0), log1p(value)).otherwise(0.0)
