"""Queries that backfill the streaming jobs from a folder of input tables, in arrival order.

Each job is restarted for every batch, so all batches after the first resume from a checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from fundstrata.deals.positions import POSITIONS
from fundstrata.functions.names import column
from fundstrata.sources.files import Folder
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.sources.landing import extract_file_name, write_files
from fundstrata.sources.rescue import RESCUED_DATA
from fundstrata.streaming import changes, rollups
from fundstrata.streaming.files import (
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    feed_columns,
    load_new_files,
)
from fundstrata.streaming.replay import arrival_batches, replay
from fundstrata.warehouse import Warehouse

# The buyout endpoint's table, and the mapping from its source headers to output column names.
BUYOUT_TABLE = "buyout_rounds"
BUYOUT_COLUMNS = {
    "DEAL ID": "deal_id",
    "TARGET NAME": "target_name",
    "DEAL DATE": "deal_date",
    "DEAL SIZE (MN)": "deal_size_mn",
    "SUMMARY": "summary",
    "LEAD SECTOR": "lead_sector",
    "ACTION": "change_action",
}


def schema_evolution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load buyout files into bronze, handling new and reordered columns, and return all records."""
    warehouse = Warehouse.scratch(spark)
    bronze = warehouse.bronze(BUYOUT_TABLE).create(LINEAGE_COLUMNS)
    calls_df = read_input(spark, data_dir, "feed_calls")
    extracts_df = calls_df.filter(
        (col("target_table") == BUYOUT_TABLE) & col("csv_text").isNotNull()
    )
    Folder(spark, warehouse.landing).create()
    for batch_df in arrival_batches(extracts_df, col("started_at")):
        files_df = batch_df.select(
            extract_file_name().alias("file_path"), col("csv_text").alias("text")
        )
        write_files(files_df, warehouse.landing).count()
        load_new_files(warehouse.landing, bronze)
    header_map = feed_columns(bronze)
    null_col = lit(None).cast("string")
    return bronze.read().select(
        *(
            (column(header_map[h]) if h in header_map else null_col).alias(name)
            for h, name in BUYOUT_COLUMNS.items()
        ),
        col(RESCUED_DATA).isNotNull().alias("rescued"),
        substring_index(SOURCE_FILE, "/", -1).alias("source_file"),
        "snapshot_date",
    )


def change_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the version history of deal positions."""
    warehouse = Warehouse.scratch(spark)
    feed_df = read_input(spark, data_dir, "deal_changes")
    replay(
        feed_df,
        col("load_dts"),
        lambda stream: changes.stream_history(
            stream, POSITIONS, warehouse, "positions"
        ),
    )
    return warehouse.history("positions").read()


def current_positions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply deal changes and return the currently open positions."""
    warehouse = Warehouse.scratch(spark)
    feed_df = read_input(spark, data_dir, "deal_changes")
    target_args = (POSITIONS, warehouse, "positions")
    replay(
        feed_df,
        col("load_dts"),
        lambda stream: changes.stream_current_state(stream, *target_args),
    )
    return changes.read_current_state(*target_args)


def failure_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily success and failure counts per domain from the audit log."""
    warehouse = Warehouse.scratch(spark)
    audit_df = read_input(spark, data_dir, "feed_audit_log")
    replay(
        audit_df,
        col("created_timestamp"),
        lambda stream: rollups.stream_outcome_counts(stream, warehouse),
    )
    return warehouse.table(rollups.OUTCOME_COUNTS).read()


def fund_capital_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the capital raised per fund and month from the investment extracts."""
    warehouse = Warehouse.scratch(spark)
    extracts_df = read_input(spark, data_dir, "crm_investment_extracts")
    replay(
        extracts_df,
        col("extracted_at"),
        lambda stream: rollups.stream_fund_capital(stream, warehouse),
    )
    return warehouse.table(rollups.FUND_CAPITAL).read()


def email_click_leads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally derive leads from the email clicks in the marketing syncs."""
    warehouse = Warehouse.scratch(spark)
    syncs_df, contacts_df = read_inputs(
        spark, data_dir, "marketing_extracts", "crm_contacts"
    )
    replay(
        syncs_df,
        col("synced_at"),
        lambda stream: rollups.stream_click_leads(stream, contacts_df, warehouse),
    )
    return warehouse.table(rollups.CLICK_LEADS).read()
