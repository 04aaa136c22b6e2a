"""Preserve fields that do not match a table's schema as rescued data.

Readers collect the fields that they cannot map to a column in ``UNBOUND``. This module converts them
to ``_rescued_data``, a JSON object of the rescued fields, or null if there are none.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    map_from_entries,
    size,
    struct,
    to_json,
    when,
)

from fundstrata.functions.names import column

Reader = Callable[[Column], Column]

RESCUED_DATA = "_rescued_data"
UNBOUND = "__unbound"
UNBOUND_TYPE = "array<struct<name: string, value: string>>"


def named_value(name: str, value: Column) -> Column:
    """Build a (name, value) struct for the ``UNBOUND`` array."""
    return struct(lit(name).alias("name"), value.alias("value"))


def _as_json(entries: Column) -> Column:
    return when(size(entries) > 0, to_json(map_from_entries(entries)))


def rescue_unbound(records: DataFrame) -> DataFrame:
    """Move all unbound fields, including empty ones, to ``_rescued_data``."""
    return records.withColumn(RESCUED_DATA, _as_json(col(UNBOUND))).drop(UNBOUND)


def convert_or_rescue(
    records: DataFrame, parsers: Mapping[str, Reader], columns: Mapping[str, str]
) -> DataFrame:
    """Convert columns using ``parsers``, which is keyed by header name.

    Values that parse to null are rescued under their header name. Non-empty unbound fields are
    also rescued.
    """
    parsed_cols = {
        header: f"__converted{index}" for index, header in enumerate(parsers)
    }
    raw_values = {header: column(columns[header]) for header in parsers}
    invalid_values = {
        header: when(isnull(name), raw_values[header])
        for header, name in parsed_cols.items()
    }
    candidates = concat(
        array(*(named_value(*item) for item in invalid_values.items())), UNBOUND
    )
    # Most records are valid, and this check is much cheaper than building and filtering the array.
    needs_rescue = concat_ws("", *invalid_values.values(), col(UNBOUND)["value"]) != ""
    entries = when(
        needs_rescue, F.filter(candidates, lambda entry: entry["value"] != "")
    )
    return (
        records.withColumns(
            {
                name: parsers[header](raw_values[header])
                for header, name in parsed_cols.items()
            }
        )
        .withColumns(
            {
                UNBOUND: entries,
                **{columns[header]: col(name) for header, name in parsed_cols.items()},
            }
        )
        .drop(*parsed_cols.values())
        .transform(rescue_unbound)
    )
