"""Helpers for building small inputs and comparing results."""

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundstrata.crm.pulls import PULL_TABLES
from fundstrata.operators.frames import local_frame
from fundstrata.sources.files import Folder
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.sources.tables import Table


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 1 January 2025."""
    return dt.date(2024, 12, 31) + dt.timedelta(days=number)


def make_timestamp(number: int, hours: float = 0) -> dt.datetime:
    """Return the UTC timestamp ``hours`` after the start of ``day(number)``."""
    return dt.datetime.combine(day(number), dt.time(), dt.timezone.utc) + dt.timedelta(
        hours=hours
    )


def create_input_df(
    spark: SparkSession, table: str, rows: Iterable[dict], **defaults
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling omitted columns from ``defaults`` or with null."""
    schema = StructType.fromDDL(SCHEMAS[table]).toNullable()
    return local_frame(
        spark,
        [[(defaults | row).get(name) for name in schema.names] for row in rows],
        schema,
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in order as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(
        collect_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in {*SCHEMAS, *PULL_TABLES.values()}:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _row_sort_key(row: tuple) -> tuple:
    return repr([v for v in row if not isinstance(v, float)]), [
        v for v in row if isinstance(v, float)
    ]


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus {extra[:2]}, {len(missing)} missing {missing[:2]}"
    for left, right in zip(extra, missing, strict=True):
        assert all(map(_is_close, left, right)), f"{left} != {right}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_writing(table: Table) -> Iterator[None]:
    """Inject and expect a failure after the table's data files are written but before they are published."""
    original_publish = Folder.publish

    def publish_or_fail(folder: Folder, staged: str, name: str) -> None:
        if folder.uri.endswith(table.path):
            raise SimulatedJobFailure("stopped on purpose")
        original_publish(folder, staged, name)

    with patch.object(Folder, "publish", publish_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, running the query first so the plan reflects adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
