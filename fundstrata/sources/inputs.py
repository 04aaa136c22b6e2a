"""Schemas and Parquet readers for the warehouse's input tables."""

from pyspark.sql import DataFrame, SparkSession

_BRONZE_LINEAGE = (
    "rescued_data string, load_dts timestamp, source_file string, snapshot_date date"
)

_CRM_VERSION = """
    is_deleted boolean, last_modified_date timestamp, system_modstamp timestamp,
    start_at timestamp, end_at timestamp, store string"""

# Metric columns shared by both advisor extracts. Rank and date types vary by table.
ADVISOR_FIGURES = """
    sales_rank_90day {rank}, sales_score_90day double, sales_rank_180day {rank}, sales_score_180day double,
    sales_rank_12mo {rank}, sales_score_12mo double, sales_12mo double, sales_frequency double,
    last_purchase {date}, max_purchase double, new_manager string,
    rank_aum double, aum_score double, aum double,
    reds_rank_90day {rank}, reds_score_90day double, reds_rank_180day {rank}, reds_score_180day double,
    reds_rank_12mo {rank}, reds_score_12mo double, reds_12mo double, reds_frequency double,
    last_red {date}, max_red double, sales_growth_yr double, sales_momentum_score double"""

SCHEMAS = {
    "endpoint_registry": """
        source_system string NOT NULL, api_name string NOT NULL, api_domain string NOT NULL,
        endpoint_url string NOT NULL, api_version_used int, is_incremental boolean,
        refresh_frequency string, primary_key_columns string, last_watermark_value int,
        target_table string, is_active boolean""",
    "feed_calls": """
        run_id bigint, started_at timestamp, endpoint_url string, api_domain string, target_table string,
        api_version_used int, is_incremental boolean, last_watermark_value int,
        replies array<struct<http_status: int, exception_type: string, exception_text: string>>,
        csv_text string""",
    "feed_audit_log": """
        api_domain string NOT NULL, endpoint_url string, target_table string, watermark_used string,
        status string NOT NULL, error_message string, run_id string, created_timestamp timestamp NOT NULL""",
    "deal_changes": f"""
        deal_id string, investor_id string, fund_id string, investor_name string, deal_date string,
        deal_status string, industry string, deal_size_mn string, stake_pct string, notes string,
        change_action string, {_BRONZE_LINEAGE}""",
    "fund_snapshots": f"""
        fund_id string, fund_name string, manager_id string, strategy string, fund_status string,
        fund_size_mn string, management_fee_pct string, carry_pct string, terms_note string,
        {_BRONZE_LINEAGE}""",
    "crm_accounts": f"""
        account_id string, account_name string, record_type_id string, parent_id string, owner_id string,
        firm_crd string, institution_id_18digit string, funds_available string, total_assets_mil double,
        total_fund_commitments_mn decimal(19,4), aum_mil double, last_activity date,
        last_appointment_date date, internal_coverage string, lead_management string,
        relationship_status string, likelihood_of_reinvestment string, billing_city string,
        billing_state string, billing_country string, phone string, feed_firm_id string,
        sub_region string, territory string, {_CRM_VERSION}""",
    "crm_contacts": f"""
        crm_contact_id string, account_id string, rep_crd string, contact_id_18digit string,
        full_name string, email string, job_title string, has_opted_out_of_email boolean, {_CRM_VERSION}""",
    "crm_record_types": """
        record_type_id string, type_name string, developer_name string, object_type string,
        is_active boolean, system_modstamp timestamp, start_at timestamp, end_at timestamp""",
    "crm_investment_extracts": """
        investment_id string, system_modstamp timestamp, is_deleted boolean, rep_contact_id string,
        account_id string, fund_name string, deposit_date date, original_capital decimal(18,2),
        current_capital decimal(18,2), current_units double, submission_method string, notes string,
        view_count int, extracted_at timestamp""",
    "marketing_extracts": """
        record_id bigint, object_name string, updated_at timestamp, campaign_id bigint, recipient string,
        event_type string, occurred_at timestamp, amount decimal(18,2), properties_json string,
        synced_at timestamp""",
    "advisor_vehicle": f"""
        as_of_date date, contact_id bigint, crd_number bigint, asset_class string, vehicle_wrapper string,
        {ADVISOR_FIGURES.format(rank="double", date="string")}""",
    "advisor_overall": f"""
        as_of_date date, contact_id bigint, crd_number bigint, firm_crd bigint, firm_id decimal(20,0),
        office_id decimal(20,0), firm_name string, channel_name string, territory_name string,
        rep_type string, contact_name string, email_address string, office_phone string,
        address_line_1 string, address_line_2 string, city string, state_code string, zip string,
        relationship string, qualified_investor double, {ADVISOR_FIGURES.format(rank="int", date="string")}""",
    "advisor_files": "file_id bigint, file_name string, modified_at timestamp, content string",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
