"""Marketing jobs and reports that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundstrata.advisors.campaign import (
    exclude_placeholders,
    get_latest_as_of_date,
    filter_month,
)
from fundstrata.crm.versions import current_investments
from fundstrata.marketing import engagement
from fundstrata.marketing.replication import (
    RECORD_KEY,
    latest_records,
    replicate_objects,
)
from fundstrata.operators.frames import union_all
from fundstrata.operators.quality import select_columns
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.streaming.replay import growing_table
from fundstrata.warehouse import Warehouse


def _read_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_records(read_input(spark, data_dir, "marketing_extracts"))


def marketing_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all objects incrementally in sync order and return the union of their tables."""
    warehouse = Warehouse.scratch(spark)
    extracts = read_input(spark, data_dir, "marketing_extracts")
    for cumulative_extracts in growing_table(extracts, col("synced_at")):
        replicate_objects(warehouse, cumulative_extracts)
    tables = [
        warehouse.marketing_object(name).read()
        for name in warehouse.marketing_objects()
    ]
    return select_columns(
        union_all(tables or [extracts]), [*RECORD_KEY, *extracts.columns]
    )


def campaign_mail_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's advisor email addresses, each marked mailable or with a suppression reason."""
    overall, vehicle, contacts = read_inputs(
        spark, data_dir, "advisor_overall", "advisor_vehicle", "crm_contacts"
    )
    advisors = exclude_placeholders(
        filter_month(overall, get_latest_as_of_date(vehicle))
    )
    return engagement.classify_mail_eligibility(
        advisors, contacts, _read_latest_records(spark, data_dir)
    )


def email_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's funnel metrics from send to form submission, with spend and budget."""
    return engagement.campaign_funnel(_read_latest_records(spark, data_dir))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses for sends, opens and clicks, per day and over the trailing 30 days."""
    return engagement.daily_reach(_read_latest_records(spark, data_dir))


def email_investment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each investment to the last campaign email its sales rep opened or clicked."""
    extracts, contacts = read_inputs(
        spark, data_dir, "crm_investment_extracts", "crm_contacts"
    )
    return engagement.attribute_investments(
        current_investments(extracts), contacts, _read_latest_records(spark, data_dir)
    )
