"""Incrementally load delimited files into a bronze table with schema evolution."""

import logging
import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, current_timestamp, posexplode, when

from fundstrata.functions.parsing import snapshot_date_from_path
from fundstrata.operators.frames import collect_at_most
from fundstrata.operators.quality import select_columns
from fundstrata.sources.delimited import MAX_COLUMNS, column_names
from fundstrata.sources.files import is_csv, stream_files
from fundstrata.sources.records import read_records, with_headers
from fundstrata.sources.rescue import RESCUED_DATA, UNBOUND, rescue_unbound
from fundstrata.sources.tables import BATCH, REMOVED, SLICE, Table
from fundstrata.streaming.batches import write_available_batches

SOURCE_FILE = "_source_file"
LINEAGE_COLUMNS = f"{RESCUED_DATA} string, load_dts timestamp, {SOURCE_FILE} string, snapshot_date date"

# Columns added by bronze and history tables. Source headers that collide with them are renamed.
_RESERVED_COLUMNS = (
    RESCUED_DATA,
    "load_dts",
    SOURCE_FILE,
    "snapshot_date",
    "start_at",
    "end_at",
)
_INTERNAL_COLUMNS = (BATCH, SLICE, REMOVED, UNBOUND)
_HEADERS_KEY = "feed_columns"

# Target input size per task and estimated cost of opening a file, both in bytes.
_TASK_BYTES, _OPENING_BYTES = 64 * 2**20, 2**18
# Spark sizes input splits by full file size plus a 4 MB open cost per file. Starting a Python task costs far more
# than reading the few headers in one split, so many splits are coalesced into each task.
_HEADER_SPLITS_PER_TASK = 64

log = logging.getLogger(__name__)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the load timestamp and the snapshot date, if any, parsed from the file name in ``_source_file``."""
    return df.withColumns(
        {
            "load_dts": current_timestamp(),
            "snapshot_date": snapshot_date_from_path(SOURCE_FILE),
        }
    )


def feed_columns(bronze: Table) -> dict[str, str]:
    """Return a mapping from each header loaded so far to its column name."""
    return bronze.progress().get(_HEADERS_KEY, {})


def load_new_files(folder: str, bronze: Table) -> None:
    """Append the records from all CSV files not yet loaded. Files can be of any size.

    Fields are mapped by header name and loaded as strings. New headers add columns, and unmapped fields
    are stored in ``_rescued_data``. Non-CSV files are skipped, logged and counted under ``passed_over``
    in the table's progress.
    """

    def append_batch(files_df: DataFrame, progress: dict) -> None:
        headers, metrics = _inspect_batch(files_df, folder)
        if metrics["others"]:
            log.warning(
                "Passed over %d files that are not CSV, such as %s",
                metrics["others"],
                metrics["example"],
            )
        columns = column_names(
            headers, _RESERVED_COLUMNS + _INTERNAL_COLUMNS, known=feed_columns(bronze)
        )
        paths_df = (
            files_df.filter(is_csv())
            .select("path")
            .coalesce(math.ceil((metrics["work"] or 1) / _TASK_BYTES))
        )
        records_df = read_records(paths_df, folder, columns).toDF(
            SOURCE_FILE, *columns.values(), UNBOUND
        )
        df = with_lineage(rescue_unbound(records_df))
        output_df = select_columns(
            df, [*columns.values(), RESCUED_DATA, "load_dts", *df.columns]
        )
        skipped_count = bronze.progress().get("passed_over", 0) + metrics["others"]
        bronze.append(
            output_df, progress | {_HEADERS_KEY: columns, "passed_over": skipped_count}
        )

    write_available_batches(stream_files(bronze.spark, folder), bronze, append_batch)


def _inspect_batch(files_df: DataFrame, folder: str) -> tuple[list[str], dict]:
    """Return a batch's header names, ordered by position, and its metrics.

    The metrics are the estimated read cost in bytes (``work``), the number of non-CSV files (``others``)
    and the path of one such file (``example``).
    """
    observation = Observation()
    num_tasks = math.ceil(
        (files_df.rdd.getNumPartitions() or 1) / _HEADER_SPLITS_PER_TASK
    )
    observed_df = files_df.coalesce(num_tasks).observe(
        observation,
        F.sum(col("length") + _OPENING_BYTES).alias("work"),
        count_if(~is_csv()).alias("others"),
        F.min(when(~is_csv(), col("path"))).alias("example"),
    )
    headers_df = with_headers(observed_df.filter(is_csv()), folder).select(
        posexplode("header").alias("place", "name")
    )
    positions = collect_at_most(
        headers_df.groupBy("name").min("place"), MAX_COLUMNS, "header names"
    )
    return [
        name for _, name in sorted((position, name) for name, position in positions)
    ], observation.get
