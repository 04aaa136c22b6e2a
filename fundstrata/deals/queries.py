"""Deal position jobs and reports that read from a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundstrata.crm.versions import current_records, open_live_rows
from fundstrata.deals import network, positions, quality
from fundstrata.deals.positions import POSITIONS
from fundstrata.functions.dates import month_ends
from fundstrata.functions.numbers import zero_if_null
from fundstrata.funds.snapshots import join_terms_as_of
from fundstrata.operators.joins import skew_join
from fundstrata.operators.quality import key_rule_report
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.warehouse import Warehouse


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the version history of all positions."""
    history = Warehouse.scratch(spark).history("deal_positions")
    positions.rebuild_history(read_input(spark, data_dir, "deal_changes"), history)
    return history.read()


def null_key_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass and fail each key rule per snapshot date."""
    return key_rule_report(
        read_input(spark, data_dir, "deal_changes"), POSITIONS.keys, ["snapshot_date"]
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the string-typed changes into a typed table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    typed_table = warehouse.table("typed/deal_changes")
    reject_table = warehouse.table("typed/deal_changes_rejected")
    quality.insert_typed(
        read_input(spark, data_dir, "deal_changes"), typed_table, reject_table
    )
    return typed_table.read()


def change_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and inconsistent changes per snapshot date."""
    return quality.detect_anomalies(read_input(spark, data_dir, "deal_changes"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feed column by month to help detect data drift."""
    columns = [*POSITIONS.keys, *POSITIONS.values, POSITIONS.action]
    return quality.monthly_profile(read_input(spark, data_dir, "deal_changes"), columns)


def investor_positions_month_end(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = dt.date(2025, 1, 1),
    months: int = 6,
) -> DataFrame:
    """Return each investor's open position count and deal volume at each month end."""
    changes = read_input(spark, data_dir, "deal_changes")
    totals = positions.investor_totals_as_of(changes, month_ends(first_month, months))
    return totals.withColumnRenamed("day", "month_end")


def late_change_restatement(
    spark: SparkSession, data_dir: str, quarter_end: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    """Find positions whose quarter-end state was restated by late-arriving files."""
    return positions.find_restatements(
        read_input(spark, data_dir, "deal_changes"), quarter_end
    )


def position_fund_terms_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to its fund's terms as of the position's opening date."""
    changes, snapshots = read_inputs(spark, data_dir, "deal_changes", "fund_snapshots")
    term_cols = ["fund_status", "management_fee_pct", "carry_pct"]
    return join_terms_as_of(
        positions.opening_dates(changes), "opened_on", snapshots, term_cols
    )


def crm_investor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current deal activity for each CRM account linked to an investor in the feed."""
    accounts, changes = read_inputs(spark, data_dir, "crm_accounts", "deal_changes")
    linked_accounts = (
        current_records(accounts, "account_id")
        .select("account_id", "feed_firm_id")
        .dropna()
    )
    activity = positions.investor_activity(changes).withColumnRenamed(
        "investor_id", "feed_firm_id"
    )
    count_exprs = [
        zero_if_null(name).alias(name) for name in ("open_positions", "deals")
    ]
    enriched = skew_join(linked_accounts, activity, ["feed_firm_id"], "left")
    return enriched.select(
        *linked_accounts.columns, *count_exprs, "top_industry", "last_change"
    )


def coinvestor_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's five most frequent co-investors in open positions."""
    return network.top_coinvestors(read_input(spark, data_dir, "deal_changes"))


def investor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's centrality in the co-investment network."""
    return network.influence(read_input(spark, data_dir, "deal_changes"))


def investor_introduction_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-investment hops from each investor to the nearest firm in the CRM."""
    accounts, changes = read_inputs(spark, data_dir, "crm_accounts", "deal_changes")
    known_investors = open_live_rows(accounts).select(
        col("feed_firm_id").alias("investor_id")
    )
    return network.introduction_paths(changes, known_investors)
