"""Small helpers for assembling DataFrames."""

import datetime as dt
from collections.abc import Iterable, Sequence
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    year,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundstrata.functions.names import column


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``fill_missing`` is set."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    left = union_all(dfs[:mid], fill_missing)
    right = union_all(dfs[mid:], fill_missing)
    return left.unionByName(right, fill_missing)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as config or status rows, that can be scanned without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` above ``max_rows`` to protect driver memory."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"There are over {max_rows:,} {description}.")
    return rows


def distinct_dates(df: DataFrame, date_col: str) -> list[dt.date]:
    """Return the sorted distinct non-null dates in a column. Date cardinality is low enough to collect."""
    dates = df.select(column(date_col)).where(column(date_col).isNotNull()).distinct()
    return sorted(row[0] for row in dates.collect())


def _calendar(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    return local_frame(
        spark, zip_longest(dates, dates[1:]), "this date, following date"
    )


def with_next_date(
    df: DataFrame, date_col: str, dates: Sequence[dt.date], output_col: str
) -> DataFrame:
    """Keep rows whose date is in the sorted ``dates`` and add the next date (null for the last one)."""
    return df.join(
        broadcast(_calendar(df.sparkSession, dates).toDF(date_col, output_col)),
        date_col,
    )


def with_latest_date(
    df: DataFrame, date_col: str, dates: Sequence[dt.date], output_col: str
) -> DataFrame:
    """Add the latest of the sorted ``dates`` on or before each row's ``date_col``, or null if there is none.

    The broadcast lookup holds one row of candidate dates per year, so it stays under 10,000 rows.
    """
    years = explode(sequence(year("this"), year(coalesce("following", "this"))))
    lookup = _calendar(df.sparkSession, dates).select("this", years.alias("__year"))
    lookup = lookup.groupBy("__year").agg(collect_list("this").alias(output_col))
    capped_year = least(year(column(date_col)), lit(dates[-1].year if dates else 0))
    latest = array_max(F.filter(output_col, lambda date: date <= column(date_col)))
    return (
        df.join(broadcast(lookup), capped_year == col("__year"), "left")
        .withColumn(output_col, latest)
        .drop("__year")
    )
