"""Audits that detect silent data loss between the landing zone and the history tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    lit,
    when,
)

from fundstrata.feed.registry import FeedTable, feed_tables
from fundstrata.functions.names import quote_identifiers, column
from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators.frames import local_frame, union_all
from fundstrata.sources.landing import list_landed_files, path_in_landing
from fundstrata.sources.rescue import RESCUED_DATA
from fundstrata.sources.tables import Table
from fundstrata.streaming.files import SOURCE_FILE, feed_columns
from fundstrata.warehouse import Warehouse


def _bronze_tables(warehouse: Warehouse) -> dict[FeedTable, Table]:
    tables = {
        table: warehouse.bronze(table.folder)
        for table in feed_tables(warehouse.registry.read(), domains=None)
    }
    return {table: bronze for table, bronze in tables.items() if bronze.exists()}


def audit_landed_files(warehouse: Warehouse) -> DataFrame:
    """Reconcile each landed file's record count with the number of bronze rows loaded from it.

    The counts differ for files that no job loads, such as those of a domain outside all load groups.
    """
    bronze_dfs = [
        local_frame(warehouse.spark, [], f"{SOURCE_FILE} string, {RESCUED_DATA} string")
    ]
    bronze_dfs += [
        bronze.read().select(SOURCE_FILE, RESCUED_DATA)
        for bronze in _bronze_tables(warehouse).values()
    ]
    count_exprs = {"loaded_rows": F.count("*"), "rescued_rows": F.count(RESCUED_DATA)}
    by_file = union_all(bronze_dfs).groupBy(
        path_in_landing(SOURCE_FILE).alias("file_path")
    )
    return (
        list_landed_files(warehouse.spark, warehouse.landing)
        .join(
            by_file.agg(*(count.alias(name) for name, count in count_exprs.items())),
            "file_path",
            "left",
        )
        .select(
            "file_path",
            "snapshot_date",
            "records",
            *(zero_if_null(name).alias(name) for name in count_exprs),
        )
    )


def _keyed_records(table: FeedTable, bronze: Table) -> DataFrame:
    columns = feed_columns(bronze)
    key_parts = [
        column(columns[key]) if key in columns else lit(None).cast("string")
        for key in table.keys
    ]
    key = array(*key_parts)
    return bronze.read().select(
        lit(table.name).alias("target_table"),
        col(SOURCE_FILE).alias("file"),
        when(array_compact(key) == key, key).alias("key"),
        array(*quote_identifiers(columns.values())).alias("fields"),
    )


def _get_skip_reason(table: FeedTable, has_bronze: bool) -> str | None:
    if table.shared:
        return "several active endpoints deliver into it"
    if not table.keys:
        return "it has no key list or no load mode"
    return None if has_bronze else "it has no bronze table"


def audit_keys(warehouse: Warehouse) -> DataFrame:
    """Check the completeness and uniqueness of the registered key for each active endpoint's table.

    History tables drop records with an incomplete key and deduplicate by key and day. Many conflicting
    keys within a single file indicate that the key needs more columns and the history is losing records.
    Tables that cannot be checked have null counts and an explanation in ``unchecked_reason``.
    """
    schema = "target_table string, file string, key array<string>, fields array<string>"
    keyed_dfs = [local_frame(warehouse.spark, [], schema)]
    active_tables = feed_tables(warehouse.registry.read(), domains=None)
    bronze_tables = _bronze_tables(warehouse)
    skip_reasons = {
        table: _get_skip_reason(table, table in bronze_tables)
        for table in active_tables
    }
    keyed_dfs += [
        _keyed_records(table, bronze_tables[table])
        for table, reason in skip_reasons.items()
        if not reason
    ]
    status_rows = {(table.name, reason) for table, reason in skip_reasons.items()}
    has_key = col("key").isNotNull()
    counts = (
        union_all(keyed_dfs)
        .groupBy("target_table", "file", "key")
        .agg(
            F.count("*").alias("records"),
            count_distinct(when(has_key, col("fields"))).alias("variants"),
        )
        .groupBy("target_table")
        .agg(
            F.sum("records").alias("records"),
            zero_if_null(F.sum(when(~has_key, col("records")))).alias(
                "keyless_records"
            ),
            count_if(has_key & (col("records") > 1)).alias("repeated_keys"),
            count_if(col("variants") > 1).alias("conflicting_keys"),
        )
    )
    table_statuses = local_frame(
        warehouse.spark, status_rows, "target_table string, unchecked_reason string"
    )
    return table_statuses.join(counts, "target_table", "left").select(
        *counts.columns, "unchecked_reason"
    )
