"""Readers and replication configuration for the raw, full-schema pulls of all six CRM objects."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundstrata.crm.objects import CrmObject
from fundstrata.functions.names import quote_identifier
from fundstrata.operators.latest import latest_per_key

PULL_ORDER = ["system_modstamp", "extracted_at", "pull_id"]

# Accounts and contacts have dedicated pull tables. The other objects share one table with prefixed column names.
PULL_TABLES = {
    "account": "crm_pull_account",
    "contact": "crm_pull_contact",
    **dict.fromkeys(
        ["investment", "record_type", "fund_availability", "opportunity"],
        "crm_pull_others",
    ),
}

# Extraction metadata columns, and local fields that must not leave the CRM.
_EXCLUDED_COLUMNS_PATTERN = r"pull_id|extracted_at|local_[0-9]+"


def read_pulls(spark: SparkSession, data_dir: str, object_name: str) -> DataFrame:
    """Read one object's pulls, stripping the object prefix from column names. The schema comes from the files."""
    pulls = spark.read.parquet(f"{data_dir}/{PULL_TABLES[object_name]}.parquet")
    if "object_name" not in pulls.columns:
        return pulls
    prefix = f"{object_name}__"
    select_exprs = (
        f"{quote_identifier(c)} AS {quote_identifier(c.removeprefix(prefix))}"
        for c in pulls.columns
        if c.startswith(prefix)
    )
    return pulls.filter(col("object_name") == object_name).selectExpr(
        "record_id", *PULL_ORDER, *select_exprs
    )


def build_full_width_object(object_name: str, pulls: DataFrame) -> CrmObject:
    """Build a configuration that replicates every column except extraction metadata and local fields."""
    columns = tuple(
        field
        for field in pulls.columns
        if not re.fullmatch(_EXCLUDED_COLUMNS_PATTERN, field)
    )
    deleted_col = "is_deleted" if "is_deleted" in columns else None
    return CrmObject(
        object_name, "record_id", columns, deleted=deleted_col, ties=("pull_id",)
    )


def get_current_states(pulls: DataFrame) -> DataFrame:
    """Return the latest pull of each record's latest change, excluding deleted records."""
    return latest_per_key(pulls, ["record_id"], PULL_ORDER).filter(
        "is_deleted IS NOT TRUE"
    )
