"""Schema drift detection for feed endpoints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    size,
    when,
)

from fundstrata.operators.sequences import with_previous
from fundstrata.sources.delimited import SEPARATOR, has_records, extract_headers


def _header_difference(header_col: str, other_col: str) -> Column:
    column_names = array_except(header_col, other_col)
    return when(size(column_names) > 0, array_join(column_names, SEPARATOR))


def detect_header_changes(responses: DataFrame) -> DataFrame:
    """Find API responses that land a file whose header differs from the table's previous file.

    Bronze ingestion accepts schema drift silently. It still needs reporting, because a dropped column
    reads as null from then on, which creates a new version of every delivered record.
    """
    non_empty_responses = responses.filter(has_records("body"))
    headers = extract_headers(
        non_empty_responses.select(
            "target_table", "run_id", "started_at", col("body").alias("text")
        )
    )
    return (
        with_previous(
            headers,
            ["target_table"],
            "started_at",
            col("header"),
            "previous",
            [col("run_id")],
        )
        .filter(col("header") != col("previous"))
        .select(
            "target_table",
            "run_id",
            "started_at",
            _header_difference("header", "previous").alias("added_columns"),
            _header_difference("previous", "header").alias("dropped_columns"),
            (
                array_intersect("header", "previous")
                != array_intersect("previous", "header")
            ).alias("reordered"),
        )
    )
