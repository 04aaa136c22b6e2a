"""Monthly campaign pipeline: find the latest month and reload it in all three marts."""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from fundstrata.advisors import marts
from fundstrata.advisors.campaign import (
    OPPORTUNITY_ZONES,
    Campaign,
    get_latest_as_of_date,
)
from fundstrata.advisors.extracts import EXTRACTS
from fundstrata.advisors.marts import FIRM_MART, OVERALL_MART, VEHICLE_MART
from fundstrata.crm.objects import ACCOUNTS, CONTACTS, RECORD_TYPES
from fundstrata.crm.versions import with_store
from fundstrata.operators.frames import union_all
from fundstrata.session import run_concurrently
from fundstrata.sources.inputs import SCHEMAS, read_inputs
from fundstrata.warehouse import Warehouse


class CampaignInputs(NamedTuple):
    """The vendor's two extracts and the three CRM histories that the marts are built from."""

    overall: DataFrame
    vehicle: DataFrame
    accounts: DataFrame
    contacts: DataFrame
    record_types: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "CampaignInputs":
        """Read the campaign inputs from a directory of input tables."""
        table_names = [
            "advisor_overall",
            "advisor_vehicle",
            "crm_accounts",
            "crm_contacts",
            "crm_record_types",
        ]
        return cls(*read_inputs(spark, data_dir, *table_names))

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> "CampaignInputs":
        """Read the inputs from the loaded vendor extracts and CRM replicas. The marts do not need the archives."""
        extract_dfs = (
            warehouse.advisor_extract(name).read().to(StructType.fromDDL(SCHEMAS[name]))
            for name in EXTRACTS
        )
        replica_dfs = (
            warehouse.crm_replica(crm.name).read()
            for crm in (ACCOUNTS, CONTACTS, RECORD_TYPES)
        )
        return cls(*extract_dfs, *map(with_store, replica_dfs))


def load_month(
    warehouse: Warehouse,
    inputs: CampaignInputs,
    as_of: dt.date | None,
    campaign: Campaign = OPPORTUNITY_ZONES,
) -> DataFrame:
    """Reload one month in the three marts and return the advisor mart's rows. Other months are unchanged.

    Each mart is updated atomically and depends only on the inputs, so an interrupted run is safe to retry.
    """
    builders = {
        FIRM_MART: lambda: marts.build_firm_mart(
            inputs.accounts, inputs.record_types, as_of
        ),
        VEHICLE_MART: lambda: marts.build_vehicle_mart(inputs.vehicle, as_of, campaign),
    }
    firms_df, products_df = run_concurrently(
        warehouse.spark,
        lambda name: marts.write_mart_month(warehouse, name, as_of, builders[name]()),
        builders,
    )
    identities_df = marts.contact_identities(inputs.contacts, inputs.accounts, campaign)
    advisors_df = marts.build_overall_mart(
        inputs.overall, firms_df, identities_df, products_df, as_of, campaign
    )
    return marts.write_mart_month(warehouse, OVERALL_MART, as_of, advisors_df)


def run_campaign(
    warehouse: Warehouse, inputs: CampaignInputs, campaign: Campaign = OPPORTUNITY_ZONES
) -> dt.date:
    """Reload the latest month that the vendor has delivered, and return its date."""
    as_of = get_latest_as_of_date(inputs.vehicle)
    if as_of is None:
        raise ValueError(
            "The per-product advisor extract has no as_of_date, so there is no month to load."
        )
    load_month(warehouse, inputs, as_of, campaign)
    return as_of


def mart_row_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each mart by month and primary quintile."""
    quintiles = {
        FIRM_MART: lit(None).cast("int"),
        VEHICLE_MART: col("oz_quintile"),
        OVERALL_MART: col("overall_alt_quintile"),
    }
    combined_df = union_all(
        warehouse.mart(name)
        .read()
        .select(lit(name).alias("mart"), "as_of_date", quintile.alias("quintile"))
        for name, quintile in quintiles.items()
    )
    return combined_df.groupBy(*combined_df.columns).agg(count("*").alias("row_count"))
