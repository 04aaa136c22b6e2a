"""Ultimate parents and rollups over the current account hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fundstrata.crm.versions import current_records
from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators.joins import skew_join
from fundstrata.operators.trees import resolve_roots, subtree_totals


def _account_tree(accounts: DataFrame) -> DataFrame:
    """Return current accounts as tree nodes. An account whose parent is not a current account is a root."""
    current_accounts = current_records(accounts, "account_id").withColumnRenamed(
        "account_id", "node"
    )
    parent_lookup = current_accounts.select(
        col("node").alias("parent_id"), col("node").alias("parent")
    )
    return skew_join(current_accounts, parent_lookup, ["parent_id"], "left")


def find_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Return each current account's root account and depth, flagging accounts whose ancestors form a cycle."""
    return resolve_roots(_account_tree(accounts)).select(
        col("node").alias("account_id"),
        col("root").alias("root_account_id"),
        col("depth").cast("int"),
        col("root").isNull().alias("cyclic"),
    )


def family_totals(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Roll up account counts, commitments and contact counts over each current account and its descendants."""
    contact_counts = (
        current_records(contacts, "crm_contact_id")
        .groupBy(col("account_id").alias("node"))
        .count()
    )
    metrics = {
        "family_accounts": lit(1).cast("bigint"),
        "family_commitments_mn": zero_if_null("total_fund_commitments_mn").cast(
            "decimal(38,4)"
        ),
        "family_contacts": zero_if_null("count"),
    }
    nodes = (
        _account_tree(accounts)
        .join(contact_counts, "node", "left")
        .withColumns(metrics)
        .select("node", "parent", *metrics)
    )
    totals = subtree_totals(nodes, list(metrics)).withColumnRenamed(
        "node", "account_id"
    )
    return totals.withColumn(
        "family_commitments_mn", col("family_commitments_mn").cast("decimal(29,4)")
    )
