"""Landing zone I/O. Executors write each extract byte for byte to its own date-stamped file."""

import io
import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    split,
    substr,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from fundstrata.functions.dates import day_stamp, utc_day
from fundstrata.functions.names import column
from fundstrata.functions.parsing import snapshot_date_from_path
from fundstrata.sources import delimited
from fundstrata.sources.files import Folder, is_csv, list_files
from fundstrata.sources.records import (
    open_root,
    iter_records,
    with_record_counts,
    write_atomically,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches names that would allow path traversal, be hidden from Spark, break a Hadoop path or look already escaped.
_UNSAFE_NAME = r"\A[._%]|\A\z|[/\\:\p{Cntrl}]"


def path_segment(name: Column | str) -> Column:
    """Escape a name for use as a single path segment. Safe names are left unchanged."""
    name = column(name)
    return when(name.rlike(_UNSAFE_NAME), concat(lit("%"), url_encode(name))).otherwise(
        name
    )


def endpoint_folder() -> Column:
    """Build the escaped relative path ``<api_domain>/<target_table>`` for an endpoint's files and tables."""
    return concat(path_segment("api_domain"), lit("/"), path_segment("target_table"))


def extract_file_name() -> Column:
    """Build ``<target_table>_<run_id>_<yyyyMMdd>.csv``. The run ID prevents same-day extracts from colliding."""
    parts = [
        path_segment("target_table"),
        col("run_id").cast("string"),
        day_stamp(utc_day("started_at")),
    ]
    return concat(concat_ws("_", *parts), lit(".csv"))


def extract_path() -> Column:
    """Build an extract's path relative to the landing root, or null if its domain or table is null or empty."""
    has_folder = (col("api_domain") != "") & (col("target_table") != "")
    return when(has_folder, concat(endpoint_folder(), lit("/"), extract_file_name()))


def path_in_landing(path: Column | str) -> Column:
    """Return a landed file's path relative to the landing root, with each segment unescaped."""

    def unescape(segment: Column) -> Column:
        return coalesce(
            when(segment.startswith("%"), try_url_decode(substr(segment, lit(2)))),
            segment,
        )

    return array_join(
        transform(split(substring_index(column(path), "/", -3), "/"), unescape), "/"
    )


def write_files(df: DataFrame, root: str) -> DataFrame:
    """Write each row's ``text`` to its ``file_path`` under ``root`` and return the rows without ``text``.

    No file is written for a null path. Writes are lazy and run when the result is evaluated. Each file
    is renamed into place once complete, so readers never see partial files and tasks are safe to retry.
    """
    uri = Folder(df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_root(uri)
        for batch in batches:
            for path, text in zip(
                batch["file_path"].to_pylist(), batch["text"], strict=True
            ):
                if path is not None:
                    write_atomically(fs, f"{base_path}/{path}", text.as_buffer())
            yield batch.drop_columns(["text"])

    return df.mapInArrow(write_partition, df.drop("text").schema)


def land_extracts(calls_df: DataFrame, root: str) -> DataFrame:
    """Write each API call's ``csv_text`` to its endpoint directory, skipping extracts with no records.

    Returns the calls with ``csv_text`` replaced by ``file_path`` (null if no file is written). Writes are
    lazy and run when the result is evaluated.
    """
    path = when(delimited.has_records("csv_text"), extract_path())
    return write_files(
        calls_df.withColumn("file_path", path).withColumnRenamed("csv_text", "text"),
        root,
    )


def make_reply_writer(
    spark: SparkSession, root: str
) -> Callable[[Mapping, str], str | None]:
    """Create a callback that fetch tasks use to write a response body to the call's ``file_path``.

    The callback returns that path, or skips the write and returns None if the response has no records.
    """
    uri = Folder(spark, root).uri

    def write_response(call: Mapping, body: str) -> str | None:
        content = body.encode()
        if not any(islice(iter_records(io.BytesIO(content)), 1, 2)):
            return None
        fs, base_path = open_root(uri)
        write_atomically(fs, f"{base_path}/{call['file_path']}", content)
        return call["file_path"]

    return write_response


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """List the CSV files in the landing zone with their run ID, path, snapshot date, record count and size."""
    Folder(spark, root).create()
    return with_record_counts(list_files(spark, root).filter(is_csv()), root).select(
        regexp_extract("path", r"(?i)_(-?[0-9]+)_[0-9]{8}\.csv\z", 1)
        .try_cast("bigint")
        .alias("run_id"),
        path_in_landing("path").alias("file_path"),
        snapshot_date_from_path("path").alias("snapshot_date"),
        "records",
        col("length").alias("size_bytes"),
    )
