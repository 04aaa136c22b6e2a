"""Read and write the feed's pipe-delimited files on the executors with bounded memory.

History tables compare values exactly, which rules out Spark's CSV source: it normalizes line endings inside quotes,
cannot distinguish an empty extra field from a missing one, and applies one header to all files. Instead, Spark
distributes the paths and each task streams its files with Python's ``csv`` module. See :mod:`.delimited` for the format.
"""

import csv
import io
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundstrata.sources.delimited import SEPARATOR
from fundstrata.sources.files import Folder
from fundstrata.sources.rescue import UNBOUND, UNBOUND_TYPE

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Records = Iterator[list[str]]

_CHUNK_CHARACTERS = _BATCH_BYTES = 2**19
_BARE_CR_PATTERN = r"\r(?!\n)"
# Masks bare carriage returns, which ``csv`` would treat as line endings. Decoded text never contains a surrogate.
_CR_PLACEHOLDER = "\ud800"


def open_root(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a directory's Hadoop URI to a PyArrow file system and path for use in tasks."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), location
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def write_atomically(
    files: arrow_fs.FileSystem, path: str, content: pa.Buffer | bytes
) -> None:
    """Write to a temporary file and rename it into place, so that tasks are safe to retry."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    files.create_dir(parent_dir)
    with files.open_output_stream(temp_path) as stream:
        stream.write(content)
    files.move(temp_path, path)


def iter_records(stream: BinaryIO) -> Records:
    """Yield each record in a UTF-8 stream as a list of fields, starting with the header."""
    has_masked_cr = False

    def iter_lines() -> Iterator[str]:
        nonlocal has_masked_cr
        text_stream = io.TextIOWrapper(
            stream, "utf-8-sig", errors="replace", newline="\n"
        )
        while lines := text_stream.readlines(2**16):
            if re.search(_BARE_CR_PATTERN, "".join(lines)):
                lines, has_masked_cr = [
                    re.sub(_BARE_CR_PATTERN, _CR_PLACEHOLDER, line) for line in lines
                ], True
            yield from lines

    csv.field_size_limit(2**31 - 1)
    for fields in filter(None, csv.reader(iter_lines(), delimiter=SEPARATOR)):
        yield (
            [field.replace(_CR_PLACEHOLDER, "\r") for field in fields]
            if has_masked_cr
            else fields
        )


def with_headers(files: DataFrame, root: str) -> DataFrame:
    """Add a ``header`` column for files under ``root`` (null if empty), reading only the start of each file."""
    return _map_files(
        files, root, lambda records: [[[next(records, None)]]], "header array<string>"
    )


def with_record_counts(files: DataFrame, root: str) -> DataFrame:
    """Add a ``records`` column with the record count of each file under ``root``, excluding the header."""
    return _map_files(
        files,
        root,
        lambda records: [[[max(sum(1 for _ in records) - 1, 0)]]],
        "records bigint",
    )


def read_records(
    files: DataFrame, root: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read the files under ``root`` into one row per record, keeping the columns of ``files``.

    ``column_mapping`` maps header names to output string columns. Empty or missing fields become
    null. Unmapped fields are collected in ``UNBOUND`` under the name ``_c<position>``.
    """
    mapped_headers = list(column_mapping)

    def bind_fields(records: Records) -> Iterator[list]:
        header = next(records, [])
        positions = [
            header.index(name) if name in header else -1 for name in mapped_headers
        ]
        bound_positions = set(positions)
        first_unbound = min(set(range(len(mapped_headers) + 1)) - bound_positions)
        for values, offsets in _chunk_records(records):
            starts, lengths = offsets[:-1], np.diff(offsets)
            unbound = [()] * len(starts)
            for row_index in np.flatnonzero(lengths > first_unbound):
                record = values[offsets[row_index] : offsets[row_index + 1]]
                unbound[row_index] = [
                    (f"_c{i}", field)
                    for i, field in enumerate(record)
                    if i not in bound_positions
                ]
            fields = pa.array(values, pa.string())
            fields = pc.if_else(pc.equal(fields, ""), None, fields)
            yield [
                *(
                    fields.take(pa.array(starts + i, mask=(i < 0) | (lengths <= i)))
                    for i in positions
                ),
                unbound,
            ]

    ddl = ", ".join(
        [
            *(f"__field{i} string" for i in range(len(mapped_headers))),
            f"{UNBOUND} {UNBOUND_TYPE}",
        ]
    )
    return _map_files(files, root, bind_fields, ddl).toDF(
        *files.columns, *column_mapping.values(), UNBOUND
    )


def _chunk_records(records: Records) -> Iterator[tuple[list[str], np.ndarray]]:
    """Yield size-bounded chunks of records, each as a flat list of fields and an array of record offsets."""
    fields, offsets, size = [], [0], 0
    for record in records:
        fields += record
        offsets.append(len(fields))
        size += len(SEPARATOR.join(record)) + 1
        if size >= _CHUNK_CHARACTERS:
            yield fields, np.array(offsets)
            fields, offsets, size = [], [0], 0
    if fields:
        yield fields, np.array(offsets)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small batches to reduce per-batch overhead in Python and Spark."""
    pending, pending_bytes = [], 0
    for batch in batches:
        batch_bytes = batch.get_total_buffer_size()
        if pending and pending_bytes + batch_bytes > _BATCH_BYTES:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, pending_bytes = [], 0
        pending.append(batch)
        pending_bytes += batch_bytes
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def _map_files(
    files: DataFrame,
    root: str,
    read_fn: Callable[[Records], Iterable[Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply ``read_fn`` to the records of the file at each row's ``path``.

    ``read_fn`` produces batches of the new columns defined by ``ddl``. Input columns are repeated on each output row.
    """
    uri = Folder(files.sparkSession, root).uri
    schema = StructType([*files.schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_root(uri)
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                with fs.open_input_stream(
                    base_path + path.removeprefix(uri), None, 2**20
                ) as stream:
                    for new_cols in read_fn(iter_records(stream)):
                        input_cols = [
                            pa.repeat(col[row_index], len(new_cols[-1]))
                            for col in batch.columns
                        ]
                        yield pa.record_batch(
                            [*input_cols, *new_cols], schema=arrow_schema
                        )

    return files.mapInArrow(
        lambda batches: _coalesce_batches(read_partition(batches)), schema
    )
