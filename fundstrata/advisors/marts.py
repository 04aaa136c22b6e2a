"""Build the three monthly campaign marts: firms, advisors in the product segment, and all advisors."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from fundstrata.advisors.campaign import (
    OPPORTUNITY_ZONES,
    Campaign,
    exclude_placeholders,
    filter_month,
)
from fundstrata.crm.versions import open_live_rows
from fundstrata.functions.dates import date_literal
from fundstrata.functions.numbers import round_money
from fundstrata.functions.parsing import parse_mixed_date, tolerant_id
from fundstrata.operators.joins import fan_out_join, skew_join
from fundstrata.operators.latest import first_per_key
from fundstrata.operators.ranking import with_quintile, with_quintiles
from fundstrata.sources.inputs import ADVISOR_FIGURES
from fundstrata.sources.tables import Table
from fundstrata.warehouse import Warehouse

FIRM_MART = "firm_attributes"
VEHICLE_MART = "campaign_vehicle"
OVERALL_MART = "campaign_overall"

MART_SCHEMAS = {
    FIRM_MART: """
        firm_crd string, institution_name string, institution_record_type string,
        institution_id_18digit string, funds_available string, total_assets_mil double,
        total_fund_commitments_mn decimal(19,2), last_activity date, last_appointment_date date,
        lead_owner string, support string, aum_mil double, lead_management string,
        relationship_status string, likelihood_of_reinvestment string, business_city string,
        business_state_province string, business_country string, phone string, feed_firm_id string,
        parent_institution string, sub_region string, territory string, as_of_date date,
        loaded_at timestamp""",
    VEHICLE_MART: f"""
        as_of_date date, contact_id bigint, crd_number bigint, asset_class string, vehicle_wrapper string,
        {ADVISOR_FIGURES.format(rank="double", date="date")}, oz_quintile int, loaded_at timestamp""",
    OVERALL_MART: """
        crd_number bigint, contact_id bigint, firm_crd bigint, as_of_date date, firm_id decimal(20,0),
        office_id decimal(20,0), id_formula string, contact_id_18digit string, firm_name string,
        funds_available string, firm_total_commitments_mn decimal(19,2), firm_last_activity date,
        firm_last_appointment date, institution_type string, channel_name string, territory_name string,
        rep_type string, contact_name string, email_address string, office_phone string,
        address_line_1 string, address_line_2 string, city string, state_code string, zip string,
        relationship string, sales_rank_90day int, sales_score_90day double, sales_rank_180day int,
        sales_score_180day double, sales_rank_12mo int, sales_score_12mo double, sales_12mo double,
        sales_frequency double, last_purchase date, max_purchase double, new_manager string,
        qualified_investor double, rank_aum double, alt_user string, aum_score double,
        overall_alt_quintile int, aum double, reds_rank_90day int, reds_score_90day double,
        reds_rank_180day int, reds_score_180day double, reds_rank_12mo int, reds_score_12mo double,
        reds_12mo double, reds_frequency double, last_red date, max_red double, sales_growth_yr double,
        sales_momentum_score double, asset_class string, vehicle_wrapper string,
        oz_sales_rank_12mo double, oz_quintile int, loaded_at timestamp""",
}

# Maps CRM column names to their firm mart names.
_FIRM_COLUMN_NAMES = {
    "account_name": "institution_name",
    "type_name": "institution_record_type",
    "owner_id": "lead_owner",
    "internal_coverage": "support",
    "billing_city": "business_city",
    "billing_state": "business_state_province",
    "billing_country": "business_country",
    "parent_id": "parent_institution",
}

# Error value left in a firm's fund list by a failed spreadsheet lookup.
UNKNOWN_FUNDS = "#N/A"


def open_mart(warehouse: Warehouse, name: str) -> Table:
    """Return the named mart, creating it with its declared schema if it does not exist."""
    return warehouse.mart(name).create(MART_SCHEMAS[name])


def overwrite_date(table: Table, as_of: dt.date | None, df: DataFrame) -> None:
    """Overwrite one ``as_of_date`` of a table with ``df``, which may be empty. Other dates are unchanged."""
    date_error = raise_error(f"A reload of {as_of} was given rows of another date.")
    valid_date = when(
        col("as_of_date").eqNullSafe(date_literal(as_of)), col("as_of_date")
    ).otherwise(date_error)
    table.replace_slices([as_of], df.withColumn("as_of_date", valid_date))


def write_mart_month(
    warehouse: Warehouse, name: str, as_of: dt.date | None, df: DataFrame
) -> DataFrame:
    """Overwrite one month of a mart, adding a ``loaded_at`` timestamp, and return the stored rows without it."""
    mart = open_mart(warehouse, name)
    overwrite_date(mart, as_of, df.withColumn("loaded_at", current_timestamp()))
    return mart.read([as_of]).drop("loaded_at")


def _select_mart_columns(df: DataFrame, name: str) -> DataFrame:
    mart_cols = StructType.fromDDL(MART_SCHEMAS[name]).names
    return df.selectExpr(*(column for column in mart_cols if column != "loaded_at"))


def _with_trade_dates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: parse_mixed_date(name) for name in ("last_purchase", "last_red")}
    )


def _rank_ordering(df: DataFrame, *rank_cols: str) -> list[Column]:
    """Return an ascending rank order with nulls last. All other columns break ties so scores are deterministic."""
    sort_cols = dict.fromkeys([*rank_cols, "contact_id", *sorted(df.columns)])
    return [asc_nulls_last(name) for name in sort_cols]


def build_firm_mart(
    accounts: DataFrame, record_types: DataFrame, as_of: dt.date | None
) -> DataFrame:
    """Return the most recently modified account per firm CRD, based on the current CRM state.

    The join produces one row per matching record type row. Pass only the current versions of
    ``record_types`` to get one row per firm.
    """
    with_crd = open_live_rows(accounts).filter(col("firm_crd").isNotNull())
    firms = first_per_key(
        with_crd,
        ["firm_crd"],
        [desc("last_modified_date"), "account_id", desc("start_at")],
    )
    joined = skew_join(
        firms,
        record_types.select("record_type_id", "type_name"),
        ["record_type_id"],
        "left",
    )
    amounts = {
        name: round_money(name)
        for name in ("total_assets_mil", "total_fund_commitments_mn", "aum_mil")
    }
    snapshot = joined.withColumns({**amounts, "as_of_date": date_literal(as_of)})
    return _select_mart_columns(
        snapshot.withColumnsRenamed(_FIRM_COLUMN_NAMES), FIRM_MART
    )


def contact_identities(
    contacts: DataFrame, accounts: DataFrame, campaign: Campaign = OPPORTUNITY_ZONES
) -> DataFrame:
    """Return the most recently modified contact per raw CRD string, among contacts at eligible firms."""
    with_crd = open_live_rows(contacts).filter(col("rep_crd").isNotNull())
    eligible_accounts = (
        campaign.selling_accounts(accounts).select("account_id").distinct()
    )
    eligible_contacts = skew_join(
        with_crd, eligible_accounts, ["account_id"], "left_semi"
    )
    order_by = [desc("last_modified_date"), asc_nulls_last("contact_id_18digit")]
    latest_contacts = first_per_key(eligible_contacts, ["rep_crd"], order_by)
    return latest_contacts.select(
        col("rep_crd").alias("crd_number"), "contact_id_18digit"
    )


def build_vehicle_mart(
    vehicle: DataFrame, as_of: dt.date | None, campaign: Campaign = OPPORTUNITY_ZONES
) -> DataFrame:
    """Return the month's advisors in the campaign segment, with quintiles from 5 (best) to 1 by sales, then AUM."""
    segment = _with_trade_dates(
        filter_month(vehicle, as_of).filter(campaign.in_segment())
    )
    scored = with_quintile(
        segment, "oz_quintile", _rank_ordering(segment, "sales_rank_12mo", "rank_aum")
    )
    return _select_mart_columns(scored, VEHICLE_MART)


def enrich_advisors(
    advisors: DataFrame,
    firms: DataFrame,
    identities: DataFrame,
    products: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Left join advisors to a month's firm mart, contact identities and vehicle mart, keeping all matches.

    CRD join keys are compared numerically, so ``'007'`` and ``'7'`` both match 7 and each produces a row.
    """
    firm_lookup = firms.select(
        tolerant_id("firm_crd").alias("firm_crd"),
        "funds_available",
        col("total_fund_commitments_mn").alias("firm_total_commitments_mn"),
        col("last_activity").alias("firm_last_activity"),
        col("last_appointment_date").alias("firm_last_appointment"),
        col("institution_record_type").alias("institution_type"),
    )
    contact_lookup = identities.withColumn("crd_number", tolerant_id("crd_number"))
    product_rank = coalesce("sales_rank_12mo", lit(campaign.unranked_rank)).alias(
        "oz_sales_rank_12mo"
    )
    product_lookup = products.select(
        "crd_number", "asset_class", "vehicle_wrapper", product_rank
    )
    # Firms and contacts have one row per raw CRD string, but the product join has unbounded fan-out.
    advisors = fan_out_join(advisors, product_lookup, ["crd_number"])
    for lookup, join_key in [(firm_lookup, "firm_crd"), (contact_lookup, "crd_number")]:
        advisors = skew_join(advisors, lookup, [join_key], "left")
    holds_alternatives = when(col("rank_aum").isNotNull(), "Y").otherwise("")
    return advisors.withColumns(
        {"alt_user": holds_alternatives, "id_formula": lit(None).cast("string")}
    )


def build_overall_mart(
    overall: DataFrame,
    firms: DataFrame,
    identities: DataFrame,
    products: DataFrame,
    as_of: dt.date | None,
    campaign: Campaign = OPPORTUNITY_ZONES,
) -> DataFrame:
    """Enrich the month's non-placeholder advisors and assign two quintile scores from 5 (best) to 1.

    ``overall_alt_quintile`` is based on AUM and covers ranked advisors whose firm has a known fund list.
    ``oz_quintile`` is based on sales and covers advisors in the campaign segment. Each is null otherwise.
    """
    advisors = _with_trade_dates(exclude_placeholders(filter_month(overall, as_of)))
    enriched = enrich_advisors(advisors, firms, identities, products, campaign)
    is_aum_eligible = (col("funds_available") != UNKNOWN_FUNDS) & col(
        "rank_aum"
    ).isNotNull()
    quintile_specs = {
        "overall_alt_quintile": (is_aum_eligible, _rank_ordering(enriched, "rank_aum")),
        "oz_quintile": (
            col("oz_sales_rank_12mo").isNotNull(),
            _rank_ordering(enriched, "oz_sales_rank_12mo"),
        ),
    }
    return _select_mart_columns(with_quintiles(enriched, quintile_specs), OVERALL_MART)
