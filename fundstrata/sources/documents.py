"""Read CSV files of any size whose columns vary from file to file.

Spark's CSV source streams each file with bounded memory, but applies a single schema to all files by
position. Files are therefore grouped by header, and each group is read with its own schema.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, replace, url_decode

from fundstrata.operators.frames import local_frame, union_all
from fundstrata.session import run_concurrently
from fundstrata.sources.files import Folder, escape_glob
from fundstrata.sources.rescue import UNBOUND, UNBOUND_TYPE, named_value

_RAW_RECORD = "_record"
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "columnNameOfCorruptRecord": _RAW_RECORD,
}


class _Header(NamedTuple):
    """A file's header names and line ending. Spark's auto-detection would pick up line endings in quoted names."""

    names: tuple[str, ...]
    line_end: str


def normalize_header(header: str) -> str:
    """Convert a free-form spreadsheet header to snake_case, e.g. "As Of Date" to ``as_of_date``."""
    return re.sub("[^a-z0-9]+", "_", header.lower()).strip("_")


def read_documents(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read one row per CSV record, with its source ``path`` and ``columns`` as strings matched by header name.

    Unmatched fields are collected in ``UNBOUND``. For a malformed record (too many or too few fields),
    the raw text is also included there as ``_record``.
    """
    by_header = defaultdict(list)
    for path, header in zip(
        paths, run_concurrently(spark, partial(_read_header, spark), paths), strict=True
    ):
        by_header[header].append(escape_glob(path))
    schema = ", ".join(
        [
            *(f"{name} string" for name in ("path", *columns)),
            f"{UNBOUND} {UNBOUND_TYPE}",
        ]
    )
    group_dfs = (
        _read_group(spark, group, header, columns)
        for header, group in by_header.items()
        if header.names
    )
    return union_all([local_frame(spark, [], schema), *group_dfs])


def _read_header(spark: SparkSession, path: str, most_bytes: int = 4096) -> _Header:
    """Read a file's header, retrying with a larger byte limit if it may be truncated."""
    folder, file_name = path.rsplit("/", 1)
    head_bytes = Folder(spark, folder).read_bytes(file_name, most_bytes)
    buffer = io.StringIO(head_bytes.decode("utf-8-sig", errors="replace"), newline="")
    names = tuple(next(filter(None, csv.reader(buffer)), ()))
    header_text = buffer.getvalue()[: buffer.tell()]
    if len(head_bytes) == most_bytes and not buffer.read(1):
        return _read_header(spark, path, most_bytes * 4)
    return _Header(
        names,
        next(
            (ending for ending in ("\r\n", "\r") if header_text.endswith(ending)), "\n"
        ),
    )


def _read_group(
    spark: SparkSession, paths: list[str], header: _Header, columns: Sequence[str]
) -> DataFrame:
    fields = [f"_c{position}" for position in range(len(header.names))]
    bound, unbound = {}, {_RAW_RECORD: _RAW_RECORD}
    for name, field in zip(header.names, fields, strict=True):
        if normalize_header(name) in columns and normalize_header(name) not in bound:
            bound[normalize_header(name)] = field
        else:
            unbound[field if name in unbound or name in columns else name] = field
    schema = ", ".join(f"{field} string" for field in [*fields, _RAW_RECORD])
    return spark.read.csv(
        paths, schema, lineSep=header.line_end, **_CSV_OPTIONS
    ).select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("path"),
        *(expr(f"string({bound.get(name, 'NULL')}) AS {name}") for name in columns),
        array(
            *(named_value(name, col(field)) for name, field in unbound.items())
        ).alias(UNBOUND),
    )
