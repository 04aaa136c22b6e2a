"""Cursor-based incremental reads of append-only tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from fundstrata.functions.names import column
from fundstrata.sources.tables import Table

CURSOR_KEY = "read_until_micros"


def arrived_between(
    arrival_col: str, start_micros: int | None, end_micros: int | None = None
) -> Column:
    """Build a predicate for arrival times in ``(start_micros, end_micros]`` that supports file skipping."""
    predicate = column(arrival_col).isNotNull()
    if start_micros is not None:
        predicate &= column(arrival_col) > timestamp_micros(lit(start_micros))
    if end_micros is not None:
        predicate &= column(arrival_col) <= timestamp_micros(lit(end_micros))
    return predicate


def rows_since_cursor(
    df: DataFrame, arrival_col: str, target: Table
) -> tuple[DataFrame, dict]:
    """Return the rows that arrived after the target's cursor, and the progress to commit with them.

    The progress is empty if there are no new rows. Rows with the same arrival time must become visible atomically.
    """
    start = target.progress().get(CURSOR_KEY)
    end = (
        df.filter(arrived_between(arrival_col, start))
        .agg(unix_micros(F.max(column(arrival_col))))
        .first()[0]
    )
    if end is None:
        return df.filter(lit(False)), {}
    return df.filter(arrived_between(arrival_col, start, end)), {CURSOR_KEY: end}
