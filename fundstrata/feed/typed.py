"""Parse feed files using column types inferred from their header names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer, from_json

from fundstrata.functions.parsing import plain_amount, plain_date, plain_id
from fundstrata.sources import delimited
from fundstrata.sources.rescue import RESCUED_DATA, Reader, convert_or_rescue


def reader_for(header: str) -> Reader | None:
    """Return the parser for an ID, date or amount header (unit in parentheses), or None for a string column."""
    if header.endswith(" ID"):
        return plain_id
    if "DATE" in header:
        return plain_date
    return plain_amount if "(" in header else None


def read_typed(files: DataFrame) -> DataFrame:
    """Parse each file's ``text`` into records, with one typed column per header name.

    Values that fail type conversion become null and are preserved in the ``_rescued_data`` JSON column,
    along with any non-empty extra fields. That column is null for valid records.
    """
    columns = delimited.column_names(
        delimited.header_names(files), [*files.columns, RESCUED_DATA]
    )
    readers = {header: reader for header in columns if (reader := reader_for(header))}
    return convert_or_rescue(delimited.split_records(files, columns), readers, columns)


def rescued_value_counts(records: DataFrame, group_col: str) -> DataFrame:
    """Count occurrences of each rescued value by ``group_col`` and column name."""
    values = explode_outer(from_json(RESCUED_DATA, "map<string, string>"))
    rescued = records.filter(col(RESCUED_DATA).isNotNull()).select(
        group_col, values.alias("column_name", "raw_value")
    )
    return rescued.groupBy(*rescued.columns).agg(count("*").alias("occurrences"))
