"""Schema enforcement and evolution for stored tables, without silent data loss."""

import io
from collections.abc import Collection

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fundstrata.functions.names import column

# Summary file that Parquet readers use to find the schema of a whole directory.
SUMMARY_FILE = "_common_metadata"

_MAX_DECIMAL_PRECISION = 38
_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]
_DOUBLE_COMPATIBLE_TYPES = [*_INTEGER_TYPES[:3], FloatType(), DoubleType()]


def fit(
    df: DataFrame,
    target_schema: StructType,
    declared: Collection[str],
    ignored: Collection[str] = (),
) -> tuple[DataFrame, StructType]:
    """Conform ``df`` to the target schema and return it along with the evolved schema.

    New columns are appended and read as null for existing rows. ``declared`` columns are cast to their target type,
    and a null in a non-nullable one fails the write. Other columns are widened to fit both existing and incoming
    values. Raises ``TypeError`` if there is no compatible type.
    """
    source_fields = {
        source.name: source
        for source in df.schema.toNullable()
        if source.name not in ignored
    }
    fields, cast_exprs = [], {}
    for target in target_schema:
        source = source_fields.pop(target.name, None)
        if source and target.name not in declared:
            target = StructField(
                target.name, _widen_type(target.name, target.dataType, source.dataType)
            )
        fields.append(target)
        if target.nullable and (source is None or source.dataType == target.dataType):
            continue
        expr = (column(target.name) if source else lit(None)).cast(target.dataType)
        if not target.nullable:
            expr = coalesce(
                expr, raise_error(f"Column {target.name} is required but null.")
            )
        cast_exprs[target.name] = expr
    return df.withColumns(cast_exprs), StructType([*fields, *source_fields.values()])


def build_summary_file(schema: StructType) -> bytes:
    """Serialize ``schema`` as a metadata-only Parquet file, to be written to ``SUMMARY_FILE``."""
    buffer = io.BytesIO()
    arrow_schema = to_arrow_schema(schema).with_metadata(
        {"org.apache.spark.sql.parquet.row.metadata": schema.json()}
    )
    pq.write_metadata(arrow_schema, buffer)
    return buffer.getvalue()


def _widen_type(name: str, target: DataType, source: DataType) -> DataType:
    """Return a lossless common type that Spark can also use to read the existing files."""
    types = [target, source]
    if source in (target, NullType()):
        return target
    if all(t in _INTEGER_TYPES for t in types):
        return max(types, key=_INTEGER_TYPES.index)
    if all(t in _DOUBLE_COMPATIBLE_TYPES for t in types):
        return DoubleType()
    promoted = [
        DecimalType(20 if t == LongType() else 10) if t in _INTEGER_TYPES else t
        for t in types
    ]
    if all(isinstance(t, DecimalType) for t in promoted):
        integer_digits = max(t.precision - t.scale for t in promoted)
        scale = max(t.scale for t in promoted)
        if integer_digits + scale <= _MAX_DECIMAL_PRECISION:
            return DecimalType(integer_digits + scale, scale)
    raise TypeError(
        f"Column {name} is stored as {target.simpleString()} and cannot also hold {source.simpleString()}."
    )
