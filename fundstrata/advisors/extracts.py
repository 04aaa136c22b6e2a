"""Ingest the vendor's monthly advisor files from a document folder into the two bronze advisor tables.

Two kinds of CSV files are matched, recursively and case-insensitively:

* ``<overall or vehicle>_<yyyyMMdd>_v<delivery>_<part>.csv``. The month and delivery are parsed from the name.
* Any other CSV file under an ``advisor_overall`` or ``advisor_vehicle`` subfolder. Months are read from the
  ``as_of_date`` column, and all such files first discovered in the same run form one delivery.

Only the latest delivery is kept per month. If a file's size or modification time changes, its rows are replaced.
All other files, such as lock files, copies and partial uploads, are skipped and recorded as such.
"""

import datetime as dt
import logging
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructType

from fundstrata.functions.parsing import parse_as, parse_day_stamp
from fundstrata.operators.frames import union_all
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize, materialize_measured, run_concurrently
from fundstrata.sources.documents import read_documents
from fundstrata.sources.files import Folder, list_files
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.sources.rescue import RESCUED_DATA, convert_or_rescue
from fundstrata.sources.tables import Table
from fundstrata.streaming.files import SOURCE_FILE
from fundstrata.warehouse import Warehouse

EXTRACTS = ("advisor_overall", "advisor_vehicle")

_DELIVERY_FILE_PATTERN = r"/(overall|vehicle)_([0-9]{8})_v([0-9]{1,18})_[0-9]+\.csv\z"
_SUBFOLDER_FILE_PATTERN = r"\A/advisor_(overall|vehicle)/(?:.*/)?(?!~)[^/]*\.csv\z"
_FILE_STATE_COLUMNS = ["path", "length", "modificationTime"]
_FILES_PER_BATCH = 10_000

# ``delivery`` is the version number in the file name; ``first_run`` is the run that first discovered the path.
_LINEAGE_SCHEMA = f"{RESCUED_DATA} string, load_dts timestamp, {SOURCE_FILE} string, delivery bigint, first_run int"
_LISTING_SCHEMA = "path string, length bigint, modificationTime timestamp, extract_name string, first_run int"

log = logging.getLogger(__name__)


def load_extracts(warehouse: Warehouse, source_dir: str) -> None:
    """Incrementally load new and changed files into typed monthly slices, leaving other months unchanged.

    Columns are matched by name. Values that fail type conversion and columns not in the table schema
    are kept in ``_rescued_data``, so no records are dropped. Files are recorded in
    ``warehouse.vendor_files`` last, so after an interrupted run they are reloaded idempotently.
    """
    spark = warehouse.spark
    manifest = warehouse.vendor_files.create(_LISTING_SCHEMA)
    first_runs = (
        manifest.read().groupBy("path").agg(F.min("first_run").alias("first_run"))
    )
    changed_files, metrics = materialize_measured(
        list_files(spark, source_dir)
        .join(manifest.read(), _FILE_STATE_COLUMNS, "left_anti")
        .join(first_runs, "path", "left")
        .fillna({"first_run": manifest.version()})
        .withColumn(
            "extract_name", _resolve_extract_name(Folder(spark, source_dir).uri)
        ),
        extracts=collect_set("extract_name"),
        others=count_if(col("extract_name").isNull()),
    )
    if metrics["others"]:
        log.warning(
            "Passed over %d files; they are listed in %s",
            metrics["others"],
            manifest.path,
        )

    def load_extract(name: str) -> None:
        table = warehouse.advisor_extract(name).create(
            f"{SCHEMAS[name]}, {_LINEAGE_SCHEMA}"
        )
        if name in metrics["extracts"]:
            files = changed_files.filter(col("extract_name") == name).select(
                "path", "first_run"
            )
            paths = (row.path for row in files.hint("rebalance").toLocalIterator())
            while batch := list(islice(paths, _FILES_PER_BATCH)):
                _reload_affected_months(
                    table, StructType.fromDDL(SCHEMAS[name]), batch, files
                )

    run_concurrently(spark, load_extract, EXTRACTS)
    if metrics["extracts"] or metrics["others"]:
        manifest.append(changed_files.hint("rebalance"))


def _parse_file_name_group(group: int) -> Column:
    return nullif(regexp_extract(lower("path"), _DELIVERY_FILE_PATTERN, group), lit(""))


def _resolve_extract_name(root: str) -> Column:
    """Return the target table name for a file, or null if its path is not recognized."""
    by_name = when(
        parse_day_stamp(_parse_file_name_group(2)).isNotNull(),
        _parse_file_name_group(1),
    )
    by_folder = regexp_extract(
        lower(substr("path", lit(len(root) + 1))), _SUBFOLDER_FILE_PATTERN, 1
    )
    return concat(lit("advisor_"), coalesce(by_name, nullif(by_folder, lit(""))))


def _reload_affected_months(
    table: Table, schema: StructType, paths: list[str], files: DataFrame
) -> None:
    """Overwrite every month that has incoming or previously loaded rows from ``paths``."""
    typed_fields = [field for field in schema if field.dataType != StringType()]
    parsers = {
        field.name: partial(parse_as, data_type=field.dataType)
        for field in typed_fields
    }
    parsed = convert_or_rescue(
        read_documents(table.spark, paths, schema.names),
        parsers,
        {n: n for n in parsers},
    )
    lineage = {
        "as_of_date": coalesce(
            parse_day_stamp(_parse_file_name_group(2)), "as_of_date"
        ),
        "delivery": _parse_file_name_group(3).cast("bigint"),
        "load_dts": current_timestamp(),
    }
    staged = materialize(
        skew_join(parsed, files, ["path"])
        .withColumns(lineage)
        .withColumnRenamed("path", SOURCE_FILE)
    )
    is_reloaded = col(SOURCE_FILE).isin(paths)
    months = _collect_months(staged.unionByName(table.read().filter(is_reloaded)))
    merged = table.read(months).filter(~is_reloaded).unionByName(staged)
    table.replace_slices(months, _filter_latest_deliveries(merged))


def _collect_months(df: DataFrame) -> list[dt.date | None]:
    return [month for (month,) in df.select("as_of_date").distinct().collect()]


def _filter_latest_deliveries(df: DataFrame) -> DataFrame:
    """Keep each month's highest-numbered delivery regardless of arrival order, unless an unnumbered one is newer."""
    is_numbered = col("delivery").isNotNull()
    first_run = col("first_run")
    latest_deliveries = df.groupBy("as_of_date").agg(
        F.max(when(is_numbered, struct("delivery", first_run))).alias("__highest"),
        F.max(when(~is_numbered, first_run)).alias("__latest_run"),
    )
    use_latest_run = col("__highest").isNull() | (
        col("__latest_run") > col("__highest.first_run")
    )
    is_latest = when(
        use_latest_run, ~is_numbered & (first_run == col("__latest_run"))
    ).otherwise(col("delivery") == col("__highest.delivery"))
    return skew_join(
        df,
        latest_deliveries,
        ["as_of_date"],
        "left_semi",
        nulls_match=True,
        condition=is_latest,
    )


def summarize_loaded_months(warehouse: Warehouse) -> DataFrame:
    """Return the delivery number, max AUM, and file, row, rescued row and advisor counts per extract and month."""
    combined = union_all(
        warehouse.advisor_extract(name)
        .read()
        .select(
            "as_of_date", "delivery", SOURCE_FILE, "contact_id", "aum", RESCUED_DATA
        )
        .withColumn("extract_name", lit(name))
        for name in EXTRACTS
    )
    return combined.groupBy("extract_name", "as_of_date").agg(
        F.max("delivery").alias("delivery"),
        count_distinct(SOURCE_FILE).alias("files"),
        count("*").alias("row_count"),
        count(RESCUED_DATA).alias("rescued_rows"),
        count_distinct("contact_id").alias("advisors"),
        F.max("aum").alias("max_aum"),
    )
