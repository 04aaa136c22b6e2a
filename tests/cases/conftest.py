"""Fixtures for running queries on small inputs with hand-computed expected results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundstrata.catalog import all_queries
from fundstrata.sources.inputs import SCHEMAS


class Case:
    """Test helper that writes input tables to a folder and runs queries against them."""

    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def given(self, table: str, columns: str, *rows: tuple, **defaults) -> None:
        """Write an input table. Rows supply the space-separated ``columns``; the rest use ``defaults`` or null."""
        schema = (
            to_arrow_schema(StructType.fromDDL(SCHEMAS[table]).toNullable())
            if table in SCHEMAS
            else None
        )
        records = [
            defaults | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), self._folder / f"{table}.parquet"
        )

    def run(self, query_name: str, columns: str = "*") -> DataFrame:
        """Run the named query and select the space-separated ``columns`` from its result."""
        return all_queries()[query_name](self._spark, str(self._folder)).select(
            *columns.split()
        )


@pytest.fixture
def case(spark, tmp_path) -> Case:
    return Case(spark, tmp_path)
