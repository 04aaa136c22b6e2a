"""Campaign marts, analyses and models over a folder of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundstrata.advisors import backfill, lists, market, marts, models, sales
from fundstrata.advisors.campaign import (
    exclude_placeholders,
    get_latest_as_of_date,
    filter_month,
)
from fundstrata.advisors.extracts import load_extracts, summarize_loaded_months
from fundstrata.advisors.recommendations import recommend_segments
from fundstrata.crm.versions import current_investments
from fundstrata.operators.latest import latest_per_key
from fundstrata.plans.monthly import CampaignInputs, load_month
from fundstrata.session import scratch_path
from fundstrata.sources.files import Folder
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.sources.landing import path_segment, write_files
from fundstrata.streaming.replay import arrival_batches
from fundstrata.warehouse import Warehouse


def _latest_month(spark: SparkSession, data_dir: str) -> dt.date | None:
    return get_latest_as_of_date(read_input(spark, data_dir, "advisor_vehicle"))


def advisor_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vendor uploads in batches, in arrival order, and return a summary of each loaded month."""
    warehouse = Warehouse.scratch(spark)
    documents_dir = scratch_path(spark, "documents")
    Folder(spark, documents_dir).create()
    for uploads in arrival_batches(
        read_input(spark, data_dir, "advisor_files"), col("modified_at"), runs=2
    ):
        latest_uploads = latest_per_key(
            uploads, ["file_name"], ["modified_at", "file_id"]
        )
        files = latest_uploads.select(
            path_segment("file_name").alias("file_path"), col("content").alias("text")
        )
        write_files(files, documents_dir).count()
        load_extracts(warehouse, documents_dir)
    return summarize_loaded_months(warehouse).drop("rescued_rows")


def firm_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the latest month of the firm mart."""
    as_of = _latest_month(spark, data_dir)
    firms = marts.build_firm_mart(
        *read_inputs(spark, data_dir, "crm_accounts", "crm_record_types"), as_of
    )
    return marts.write_mart_month(
        Warehouse.scratch(spark), marts.FIRM_MART, as_of, firms
    )


def contact_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one CRM contact per advisor CRD, among contacts at firms eligible to sell the campaign's funds."""
    return marts.contact_identities(
        *read_inputs(spark, data_dir, "crm_contacts", "crm_accounts")
    )


def vehicle_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the latest month of the product mart."""
    vehicle = read_input(spark, data_dir, "advisor_vehicle")
    as_of = get_latest_as_of_date(vehicle)
    return marts.write_mart_month(
        Warehouse.scratch(spark),
        marts.VEHICLE_MART,
        as_of,
        marts.build_vehicle_mart(vehicle, as_of),
    )


def overall_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the latest month of the advisor mart and its two upstream marts."""
    inputs = CampaignInputs.from_folder(spark, data_dir)
    return load_month(
        Warehouse.scratch(spark), inputs, get_latest_as_of_date(inputs.vehicle)
    )


def firm_attributes_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill firm attributes for every month from point-in-time CRM data."""
    tables = read_inputs(
        spark, data_dir, "advisor_vehicle", "crm_accounts", "crm_record_types"
    )
    return backfill.backfill_firms(Warehouse.scratch(spark), *tables).read()


def segment_quintiles_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill advisor quintiles for every product segment and month."""
    vehicle = read_input(spark, data_dir, "advisor_vehicle")
    return backfill.backfill_quintiles(Warehouse.scratch(spark), vehicle).read()


def quintile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month advisor transitions between asset quintiles."""
    return market.quintile_transitions(
        read_input(spark, data_dir, "advisor_overall"), _latest_month(spark, data_dir)
    )


def approx_quintile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate asset quintile cutoffs for every month and product segment."""
    return market.quintile_cutoffs(read_input(spark, data_dir, "advisor_vehicle"))


def advisor_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market totals by month, channel, territory and firm."""
    return market.market_rollup(read_input(spark, data_dir, "advisor_overall"))


def advisor_firm_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find advisors who changed firms, with each firm's eligibility to sell the campaign's funds."""
    return market.find_firm_changes(
        *read_inputs(spark, data_dir, "advisor_overall", "crm_accounts")
    )


def vehicle_overall_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies in advisor assets between the two vendor extracts."""
    return market.reconcile_assets(
        *read_inputs(spark, data_dir, "advisor_overall", "advisor_vehicle")
    )


def territory_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five prospects per territory for the campaign's product."""
    tables = read_inputs(
        spark, data_dir, "advisor_overall", "advisor_vehicle", "crm_accounts"
    )
    return sales.build_call_list(*tables, _latest_month(spark, data_dir))


def own_share_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute our funds' share of each advisor's sales over the trailing year."""
    overall, contacts = read_inputs(spark, data_dir, "advisor_overall", "crm_contacts")
    investments = current_investments(
        read_input(spark, data_dir, "crm_investment_extracts")
    )
    return sales.own_share(
        overall, investments, contacts, _latest_month(spark, data_dir)
    )


def crm_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report advisor-to-CRM match coverage on manually entered CRD numbers."""
    return sales.match_coverage(
        *read_inputs(spark, data_dir, "advisor_overall", "crm_accounts", "crm_contacts")
    )


def fuzzy_firm_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate CRM accounts for vendor firms by fuzzy name matching."""
    return sales.find_similar_firms(
        *read_inputs(spark, data_dir, "advisor_overall", "crm_accounts")
    )


def mart_repeated_advisors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advisors whom the latest month of the advisor mart would list more than once, and why."""
    overall, vehicle, accounts, contacts, record_types = CampaignInputs.from_folder(
        spark, data_dir
    )
    as_of = get_latest_as_of_date(vehicle)
    firms = marts.build_firm_mart(accounts, record_types, as_of)
    identities = marts.contact_identities(contacts, accounts)
    return lists.find_duplicate_advisors(overall, vehicle, firms, identities, as_of)


def campaign_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advisors who entered or left the top quintile of the campaign's segment each month."""
    return lists.top_quintile_changes(read_input(spark, data_dir, "advisor_vehicle"))


def purchase_propensity(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 5, 31)
) -> DataFrame:
    """Predict each advisor's purchase probability for the month after ``as_of``."""
    return models.predict_purchase_propensity(
        read_input(spark, data_dir, "advisor_overall"), as_of
    )


def redemption_risk(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2025, 3, 31),
    outcome_date: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Predict each holding's redemption probability for the quarter after ``as_of``."""
    return models.predict_redemption_risk(
        read_input(spark, data_dir, "advisor_vehicle"), as_of, outcome_date
    )


def advisor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the latest month's advisors into five behavioural segments."""
    overall = read_input(spark, data_dir, "advisor_overall")
    return models.cluster_advisors(
        exclude_placeholders(filter_month(overall, _latest_month(spark, data_dir)))
    )


def segment_recommendations(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 1, 31)
) -> DataFrame:
    """Recommend three product segments per advisor, excluding those held up to ``as_of``."""
    return recommend_segments(read_input(spark, data_dir, "advisor_vehicle"), as_of)
