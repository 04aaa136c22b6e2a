"""Parse the feed's pipe-delimited responses into rows and columns. See :mod:`.records` for reading files.

Each response starts with its own header. Double-quoted fields may contain delimiters, line endings and doubled
quotes. Lines end in LF or CRLF, empty lines are skipped, and whitespace is not trimmed.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
)

from fundstrata.functions.names import quote_identifiers, column
from fundstrata.operators.frames import collect_at_most
from fundstrata.sources.rescue import UNBOUND

SEPARATOR = "|"
MAX_COLUMNS = 20_000

# All quantifiers are possessive to avoid a stack overflow when matching long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_NEXT_FIELD = rf"((?:{_QUOTED_FIELD})?+[^|]*+)\|"
_NEXT_RECORD = rf"""(?x)
    \G (?:\A\x{{FEFF}})?+ (?:\r?\n)*+         # skip a byte order mark and empty lines
    ( (?: [^"\r\n]++                          # ordinary characters
        | (?<![^|\n\x{{FEFF}}]) {_QUOTED_FIELD}     # quoted text, at the start of a field only
        | " | \r(?!\n)                        # a stray quote or carriage return
    )++ )
"""


def _parse_fields(record_expr: str) -> Column:
    """Split a record, given as a SQL expression, into fields. Records without quotes use a plain split."""
    return expr(rf"""
        if(contains({record_expr}, '"'),
           transform(regexp_extract_all({record_expr} || '|', r'{_NEXT_FIELD}'),
                     f -> if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)),
           split({record_expr}, r'\|'))
    """)


def _parse_records(text: Column | str) -> Column:
    return regexp_extract_all(column(text), lit(_NEXT_RECORD))


def has_records(text: Column | str) -> Column:
    """Check whether at least one non-empty line follows the header."""
    return column(text).rlike(rf"\A{_NEXT_RECORD}(?:\r?\n)++(?!\z)")


def extract_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``text`` with a ``header`` array, which is null for empty files."""
    header_lines_df = files_df.withColumn(
        "text", regexp_extract("text", _NEXT_RECORD, 1)
    )
    return header_lines_df.withColumn("header", _parse_fields("nullif(text, '')")).drop(
        "text"
    )


def header_names(files_df: DataFrame) -> list[str]:
    """Return the distinct header names in the ``text`` of all files, ordered by earliest position."""
    names_df = (
        extract_headers(files_df)
        .select(posexplode_outer("header").alias("place", "name"))
        .dropna()
    )
    positions = collect_at_most(
        names_df.groupBy("name").min("place"), MAX_COLUMNS, "header names"
    )
    return [
        name for _, name in sorted((position, name) for name, position in positions)
    ]


def column_names(
    headers: Iterable[str],
    reserved: Iterable[str],
    known: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map each header name to a unique column name, extending the ``known`` mapping.

    Header names are used as is unless they collide with a reserved or earlier column name, in which
    case underscores are appended. Names are compared case-insensitively, as in Spark.
    """
    column_mapping = dict(known or {})
    used_names = {"", *(name.lower() for name in [*reserved, *column_mapping.values()])}
    for header in headers:
        if header not in column_mapping:
            name = header
            while name.lower() in used_names:
                name += "_"
            column_mapping[header] = name
            used_names.add(name.lower())
    return column_mapping


def split_records(files_df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Explode each file's ``text`` into one row per record, keeping the other columns.

    ``column_mapping`` maps header names to output string columns. Empty or missing fields become
    null. Unmapped fields are collected in ``UNBOUND`` under the name ``_c<position>``.

    Records are rebalanced across partitions before their fields are parsed, so that one large file
    does not cause skew and many small files do not fragment the table.
    """
    other_cols = [name for name in files_df.columns if name != "text"]
    mapped_headers = from_json(lit(json.dumps(list(column_mapping))), "array<string>")
    # For each file, find every column's field position (-1 if absent) and the first unmapped position.
    indexed_df = (
        files_df.withColumn("__lines", _parse_records("text"))
        .withColumns(
            {"__header": _parse_fields("get(__lines, 0)"), "__wanted": mapped_headers}
        )
        .withColumn(
            "__places",
            expr(
                "transform(__wanted, name -> int(array_position(__header, name)) - 1)"
            ),
        )
        .withColumn(
            "__bound",
            expr("array_min(array_except(sequence(0, size(__wanted)), __places))"),
        )
    )
    # A non-outer explode would make Spark infer a filter for empty arrays, parsing every file twice.
    records_df = (
        indexed_df.selectExpr("*", "posexplode_outer(__lines) AS (__number, __line)")
        .filter("__number > 0")
        .hint("rebalance", "__number")
        .withColumn("__fields", _parse_fields("__line"))
    )
    exprs = (
        f"nullif(get(__fields, __places[{index}]), '')"
        for index in range(len(column_mapping))
    )
    entries = "transform(__fields, (value, place) -> named_struct('name', '_c' || place, 'value', value))"
    unbound = (
        f"filter({entries}, (entry, place) -> NOT array_contains(__places, place))"
    )
    df = records_df.selectExpr(
        *quote_identifiers(other_cols),
        *exprs,
        f"if(size(__fields) > __bound, {unbound}, array())",
    )
    return df.toDF(*other_cols, *column_mapping.values(), UNBOUND)
