"""CRM jobs and reports that read from a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundstrata.advisors.campaign import OPPORTUNITY_ZONES
from fundstrata.crm import families, timelines
from fundstrata.crm.archive import archive_versions
from fundstrata.crm.availability import check_availability
from fundstrata.crm.duplicates import cluster_duplicate_contacts
from fundstrata.crm.objects import INVESTMENTS
from fundstrata.crm.opportunities import amount_bridge
from fundstrata.crm.pulls import (
    PULL_TABLES,
    get_current_states,
    build_full_width_object,
    read_pulls,
)
from fundstrata.crm.replication import replica_sizes, replicate, replicate_all
from fundstrata.crm.versions import (
    ARCHIVE,
    LIVE,
    current_investments,
    deduplicate_versions,
    filter_by_store,
    with_store,
)
from fundstrata.operators.frames import union_all
from fundstrata.operators.history import history_union
from fundstrata.operators.periods import merge_periods
from fundstrata.sources.inputs import read_input, read_inputs
from fundstrata.streaming.replay import growing_table
from fundstrata.warehouse import Warehouse


def crm_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate investments incrementally, in extraction order, and return their version history."""
    warehouse = Warehouse.scratch(spark)
    extracts = read_input(spark, data_dir, "crm_investment_extracts")
    for cumulative_extracts in growing_table(extracts, col(INVESTMENTS.cursor)):
        replicate(warehouse, INVESTMENTS, cumulative_extracts)
    return warehouse.crm_replica(INVESTMENTS.name).read()


def crm_replicate_wide_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all columns of all six objects in one run and return size metrics for the stored replicas."""
    warehouse = Warehouse.scratch(spark)
    extracts_by_name = {name: read_pulls(spark, data_dir, name) for name in PULL_TABLES}
    extracts = {
        build_full_width_object(name, df): df for name, df in extracts_by_name.items()
    }
    replicate_all(warehouse, extracts)
    return replica_sizes(warehouse, extracts)


def crm_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full account history by combining the archive and the live replica."""
    accounts = read_input(spark, data_dir, "crm_accounts")
    return history_union(
        filter_by_store(accounts, ARCHIVE), filter_by_store(accounts, LIVE)
    )


def archive_closed_versions(
    spark: SparkSession, data_dir: str, closed_before: dt.date = dt.date(2025, 4, 1)
) -> DataFrame:
    """Load contacts, archive their old closed versions, and return every version labeled with its store."""
    warehouse = Warehouse.scratch(spark)
    contacts = read_input(spark, data_dir, "crm_contacts")
    live = warehouse.crm_replica("contact")
    archive = warehouse.crm_archive("contact")
    live.overwrite(filter_by_store(contacts, LIVE))
    archive.overwrite(filter_by_store(contacts, ARCHIVE))
    archive_versions(live, archive, "crm_contact_id", closed_before)
    versions = with_store(live.read(), archive.read())
    return versions.select(
        "store",
        "crm_contact_id",
        "start_at",
        "end_at",
        "account_id",
        "rep_crd",
        "email",
    )


def account_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level account change log with timestamps and old and new values."""
    accounts = read_input(spark, data_dir, "crm_accounts")
    return timelines.build_change_log(
        accounts, "account_id", timelines.TRACKED_ACCOUNT_COLUMNS
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and contacts whose history has gaps, overlaps or other integrity violations."""
    objects = [
        ("account", "crm_accounts", "account_id"),
        ("contact", "crm_contacts", "crm_contact_id"),
    ]
    periods = union_all(
        read_input(spark, data_dir, table).select(
            lit(name).alias("object_name"),
            col(key).alias("record_id"),
            "start_at",
            "end_at",
            "store",
        )
        for name, table, key in objects
    )
    return timelines.count_integrity_violations(periods, ["object_name", "record_id"])


def fund_eligibility_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous periods in which each firm was eligible to sell the campaign's funds."""
    versions = deduplicate_versions(
        read_input(spark, data_dir, "crm_accounts"), "account_id"
    )
    periods = merge_periods(versions.filter(OPPORTUNITY_ZONES.may_sell()), "account_id")
    return periods.withColumnsRenamed(
        {"start_at": "eligible_from", "end_at": "eligible_to"}
    )


def contact_account_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's account attributes for every validity period."""
    return timelines.contact_timeline(
        *read_inputs(spark, data_dir, "crm_contacts", "crm_accounts")
    )


def investment_credit_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each investment to its sales rep's account, owner and territory as of the deposit date."""
    tables = read_inputs(
        spark, data_dir, "crm_investment_extracts", "crm_contacts", "crm_accounts"
    )
    return timelines.credit_investments(*tables)


def investment_availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each investment's firm was eligible to sell the fund on the deposit date."""
    investments = current_investments(
        read_input(spark, data_dir, "crm_investment_extracts")
    )
    return check_availability(
        investments,
        get_current_states(read_pulls(spark, data_dir, "fund_availability")),
    )


def opportunity_amount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each firm's monthly change in opportunity amounts into added, revised, moved and removed."""
    return amount_bridge(read_pulls(spark, data_dir, "opportunity"))


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ultimate parent of each current account and flag cycles."""
    return families.find_ultimate_parents(read_input(spark, data_dir, "crm_accounts"))


def account_family_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up commitments and contacts through the account hierarchy."""
    return families.family_totals(
        *read_inputs(spark, data_dir, "crm_accounts", "crm_contacts")
    )


def contact_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate contacts and select each cluster's surviving record for a merge."""
    return cluster_duplicate_contacts(read_input(spark, data_dir, "crm_contacts"))
