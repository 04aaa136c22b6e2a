"""End-to-end pipeline runs that read a directory of input tables and write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundstrata.crm.versions import LIVE, filter_by_store
from fundstrata.feed.fetch import RECORDED_REPLIES
from fundstrata.feed.registry import feed_tables
from fundstrata.feed.stages import raise_on_failure
from fundstrata.functions.dates import utc_day
from fundstrata.operators.frames import distinct_dates
from fundstrata.plans import daily, setup
from fundstrata.session import run_concurrently
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.warehouse import Warehouse


def daily_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed over all recorded calls and return per-stage counts for each table.

    The first run backfills all days except the last. The second resumes from the saved progress.
    """
    warehouse = Warehouse.scratch(spark)
    endpoints_df, calls_df = read_inputs(
        spark, data_dir, "endpoint_registry", "feed_calls"
    )
    warehouse.registry.overwrite(endpoints_df)
    table_names = [
        table.name
        for table in feed_tables(endpoints_df, domains=None)
        if not table.shared
    ]
    calls_df = calls_df.filter(col("target_table").isin(table_names))
    days = distinct_dates(calls_df.select(utc_day("started_at").alias("day")), "day")
    for run_days in (days[:-1], days[-1:]):
        raise_on_failure(
            daily.run_feed_days(warehouse, run_days, calls_df, RECORDED_REPLIES)
        )
    return daily.feed_status(warehouse)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse with three CRM replicas and list its objects. Setup runs twice to simulate a redeployment."""
    warehouse = Warehouse.scratch(spark)
    replicas = {
        "account": filter_by_store(read_input(spark, data_dir, "crm_accounts"), LIVE),
        "contact": filter_by_store(read_input(spark, data_dir, "crm_contacts"), LIVE),
        "recordtype": read_input(spark, data_dir, "crm_record_types"),
    }
    run_concurrently(
        spark,
        lambda name: warehouse.crm_replica(name).overwrite(replicas[name]),
        replicas,
    )
    endpoints_df = read_input(spark, data_dir, "endpoint_registry")
    setup.set_up_warehouse(warehouse, endpoints_df, list(replicas))
    return setup.build_inventory(
        warehouse, setup.set_up_warehouse(warehouse, endpoints_df, list(replicas))
    )
