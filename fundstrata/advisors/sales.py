"""Record linkage between vendor advisors and the CRM, and the sales analyses built on it."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lower,
    regexp_replace,
    when,
)

from fundstrata.advisors.campaign import (
    OPPORTUNITY_ZONES,
    Campaign,
    exclude_placeholders,
    filter_month,
)
from fundstrata.crm.versions import current_records, open_live_rows
from fundstrata.functions.dates import date_literal
from fundstrata.functions.numbers import money_total, zero_if_null
from fundstrata.functions.parsing import tolerant_id
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import top_per_key
from fundstrata.operators.quality import drop_null_keys
from fundstrata.operators.similarity import find_similar_texts

DAYS_PER_YEAR = 365


def build_call_list(
    overall: DataFrame,
    vehicle: DataFrame,
    accounts: DataFrame,
    as_of: dt.date | None,
    campaign: Campaign = OPPORTUNITY_ZONES,
    per_territory: int = 5,
) -> DataFrame:
    """Return each territory's top advisors by AUM who may sell the product but have no holdings in its segment."""
    ranked = drop_null_keys(
        filter_month(overall, as_of), ["contact_id", "territory_name", "rank_aum"]
    )
    eligible = skew_join(
        exclude_placeholders(ranked),
        campaign.selling_firms(accounts),
        ["firm_crd"],
        "left_semi",
    )
    holders = (
        filter_month(vehicle, as_of)
        .filter(campaign.in_segment())
        .select("contact_id")
        .distinct()
    )
    prospects = (
        eligible.groupBy("territory_name", "contact_id")
        .agg(F.min("rank_aum").alias("rank_aum"), F.max("aum").alias("aum"))
        .join(holders, "contact_id", "left_anti")
    )
    call_list = top_per_key(
        prospects,
        ["territory_name"],
        ["rank_aum", "contact_id"],
        per_territory,
        "call_order",
    )
    return call_list.select(
        "territory_name", "call_order", "contact_id", "rank_aum", "aum"
    )


def own_share(
    overall: DataFrame,
    investments: DataFrame,
    contacts: DataFrame,
    as_of: dt.date | None,
) -> DataFrame:
    """Compute our funds' share of each advisor's market-wide sales in the year ending on ``as_of``."""
    market_by_crd = drop_null_keys(
        filter_month(overall, as_of), ["crd_number"]
    ).groupBy("crd_number")
    crd_lookup = current_records(contacts, "crm_contact_id").select(
        col("crm_contact_id").alias("rep_contact_id"),
        tolerant_id("rep_crd").alias("crd_number"),
    )
    own_sales = (
        investments.filter(
            datediff(date_literal(as_of), "deposit_date").between(0, DAYS_PER_YEAR - 1)
        )
        .groupBy("rep_contact_id")
        .agg(count("*").alias("tickets"), F.sum("original_capital").alias("own_sales"))
        .join(crd_lookup, "rep_contact_id")
        .groupBy("crd_number")
        .agg(
            F.sum("tickets").alias("tickets"),
            money_total("own_sales").alias("own_sales"),
        )
    )
    return (
        market_by_crd.agg(F.max("sales_12mo").alias("market_sales"))
        .join(own_sales, "crd_number", "left")
        .withColumns({name: zero_if_null(name) for name in ("tickets", "own_sales")})
        .withColumn(
            "own_share",
            when(col("market_sales") > 0, col("own_sales") / col("market_sales")),
        )
    )


def match_coverage(
    overall: DataFrame, accounts: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count advisor rows matching a CRM firm or contact by CRD, and ambiguous matches, per month and channel."""
    count_exprs = [
        count("*").alias("advisor_rows"),
        count_if(col("crd_number").isNull()).alias("without_crd"),
    ]
    join_specs = {
        "firm": (accounts, "account_id", "firm_crd", "firm_crd"),
        "contact": (contacts, "crm_contact_id", "rep_crd", "crd_number"),
    }
    for name, (records, id_col, raw_crd_col, join_key) in join_specs.items():
        records_by_crd = open_live_rows(records).groupBy(
            tolerant_id(raw_crd_col).alias(join_key)
        )
        overall = skew_join(
            overall,
            records_by_crd.agg(count_distinct(id_col).alias(name)),
            [join_key],
            "left",
        )
        count_exprs += [
            count(name).alias(f"{name}_matched"),
            count_if(col(name) > 1).alias(f"{name}_ambiguous"),
        ]
    return overall.groupBy("as_of_date", "channel_name").agg(*count_exprs)


def find_similar_firms(
    overall: DataFrame, accounts: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Return all pairs of vendor firms and current CRM accounts with similar names.

    Matching is case-insensitive and uses only ASCII letters and digits. The similarity join is exact,
    so no qualifying pair is missed.
    """

    def add_normalized_name(df: DataFrame, name_col: str) -> DataFrame:
        return df.withColumn(
            "text", lower(regexp_replace(name_col, "[^A-Za-z0-9]", ""))
        )

    vendor_firms = add_normalized_name(
        overall.select("firm_name").distinct(), "firm_name"
    )
    crm_firms = add_normalized_name(
        current_records(accounts, "account_id").select("account_id", "account_name"),
        "account_name",
    )
    pairs = find_similar_texts(vendor_firms, crm_firms, threshold)
    # Force sort-merge joins: Spark estimates the name columns' size from their share of the compressed files
    # and would otherwise broadcast them.
    pairs = skew_join(
        vendor_firms.withColumnRenamed("text", "left_text"),
        pairs.hint("merge"),
        ["left_text"],
    )
    pairs = skew_join(
        crm_firms.withColumnRenamed("text", "right_text"),
        pairs.hint("merge"),
        ["right_text"],
    )
    return pairs.select("firm_name", "account_id", "account_name", "similarity")
