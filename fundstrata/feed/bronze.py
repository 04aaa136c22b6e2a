"""Ingestion from the landing zone into one bronze table per active endpoint."""

from collections.abc import Collection, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
)

from fundstrata.feed.registry import LOADED_DOMAINS, FeedTable, feed_tables
from fundstrata.feed.stages import StageResult, TableSkipped, run_stage
from fundstrata.functions.names import quote_identifiers
from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators.frames import local_frame, union_all
from fundstrata.sources.files import Folder
from fundstrata.sources.rescue import RESCUED_DATA
from fundstrata.streaming.files import SOURCE_FILE, feed_columns, load_new_files
from fundstrata.warehouse import Warehouse


def load_table(warehouse: Warehouse, table: FeedTable) -> None:
    """Load a table's new files, raising ``TableSkipped`` if its landing folder is empty or unreadable."""
    landing_path = f"{warehouse.landing}/{table.folder}"
    try:
        is_empty = Folder(warehouse.spark, landing_path).is_empty()
    except Py4JJavaError as error:
        raise TableSkipped(
            f"its folder is unreadable: {error.java_exception}"
        ) from error
    if is_empty:
        raise TableSkipped("no files have landed")
    load_new_files(landing_path, warehouse.bronze(table.folder))


def load_bronze(
    warehouse: Warehouse, domains: Collection[str] | None = LOADED_DOMAINS
) -> list[StageResult]:
    """Load new files for every active endpoint in ``domains`` (None for all), using a separate stream for each."""
    return run_stage(
        warehouse.spark,
        partial(load_table, warehouse),
        feed_tables(warehouse.registry.read(), domains),
    )


def bronze_summary(warehouse: Warehouse, results: Sequence[StageResult]) -> DataFrame:
    """Summarize each table's load status, current file, row and column counts, and snapshot date range."""
    spark = warehouse.spark
    status_rows = []
    bronze_dfs = [
        local_frame(
            spark,
            [],
            "folder string, file string, day date, filled int, rescued boolean",
        )
    ]
    for table, status, _ in results:
        bronze = warehouse.bronze(table.folder)
        columns = feed_columns(bronze).values()
        status_rows.append(
            (table.folder, table.api_domain, table.name, status, len(columns))
        )
        if bronze.exists():
            bronze_dfs.append(
                bronze.read().select(
                    lit(table.folder).alias("folder"),
                    col(SOURCE_FILE).alias("file"),
                    col("snapshot_date").alias("day"),
                    size(array_compact(array(*quote_identifiers(columns)))).alias(
                        "filled"
                    ),
                    col(RESCUED_DATA).isNotNull().alias("rescued"),
                )
            )
    totals = (
        union_all(bronze_dfs)
        .groupBy("folder")
        .agg(
            count_distinct("file").alias("files"),
            count("*").alias("bronze_rows"),
            F.sum("filled").alias("filled_cells"),
            count_if("rescued").alias("rescued_rows"),
            F.min("day").alias("first_snapshot"),
            F.max("day").alias("last_snapshot"),
        )
    )
    schema = "folder string, api_domain string, target_table string, status string, feed_columns int"
    count_cols = [
        "files",
        "bronze_rows",
        "feed_columns",
        "filled_cells",
        "rescued_rows",
    ]
    return (
        local_frame(spark, status_rows, schema)
        .join(totals, "folder", "left")
        .withColumns({name: zero_if_null(name) for name in count_cols})
        .select(
            "api_domain",
            "target_table",
            "status",
            *count_cols,
            "first_snapshot",
            "last_snapshot",
        )
    )
