"""Quoting helpers for column names that contain spaces, dots, slashes or other punctuation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def column(value: Column | str) -> Column:
    """Return the column with exactly this name, or pass a column expression through unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value
