"""Temporal queries over CRM version histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from fundstrata.crm.versions import (
    current_investments,
    deduplicate_versions,
    exclude_stale_rows,
)
from fundstrata.operators.periods import join_at_close_of_day, join_overlapping
from fundstrata.operators.sequences import with_previous

TRACKED_ACCOUNT_COLUMNS = (
    "account_name",
    "record_type_id",
    "parent_id",
    "owner_id",
    "firm_crd",
    "funds_available",
    "relationship_status",
    "territory",
)


def build_change_log(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per version and tracked column whose value differs from the previous version."""
    versions = deduplicate_versions(history, key).select(
        key, "start_at", struct(*tracked_cols).alias("new")
    )
    changed_versions = with_previous(
        versions, [key], "start_at", col("new"), "old"
    ).filter(col("old") != col("new"))
    change_structs = (
        struct(
            lit(name).alias("column_name"),
            col("old")[name].cast("string").alias("old_value"),
            col("new")[name].cast("string").alias("new_value"),
        )
        for name in tracked_cols
    )
    change_log = changed_versions.select(
        key, col("start_at").alias("changed_at"), inline(array(*change_structs))
    )
    return change_log.filter(~col("old_value").eqNullSafe(col("new_value")))


def count_integrity_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count duplicate start times, overlaps, gaps, extra open periods and empty periods per record."""
    start, end = col("start_at"), col("end_at")
    periods = exclude_stale_rows(history).select(*keys, start, end).distinct()
    lagged_periods = with_previous(
        periods, keys, "start_at", struct(start, end), "before", [end.asc_nulls_last()]
    )
    starts_after_prev = col("before.start_at") < start
    prev_end = col("before.end_at")
    violations = {
        "same_start": count_if(~starts_after_prev),
        "overlap": count_if(
            starts_after_prev & (prev_end.isNull() | (prev_end > start))
        ),
        "gap": count_if(starts_after_prev & (prev_end < start)),
        "extra_open": count_if(end.isNull()) - 1,
        "empty": count_if(end <= start),
    }
    counts = lagged_periods.groupBy(*keys).agg(
        *(count.alias(name) for name, count in violations.items())
    )
    return counts.unpivot(
        list(keys), list(violations), "problem", "occurrences"
    ).filter(col("occurrences") > 0)


def contact_timeline(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every period in which a contact version overlaps a version of its account."""
    contact_period = ("contact_start", "contact_end")
    account_period = ("account_start", "account_end")

    def select_versions(
        history: DataFrame, key: str, period_cols: tuple[str, str], *columns: str
    ) -> DataFrame:
        versions = deduplicate_versions(history, key).select(
            key, *columns, "start_at", "end_at"
        )
        return versions.toDF(key, *columns, *period_cols)

    contact_versions = select_versions(
        contacts, "crm_contact_id", contact_period, "account_id", "rep_crd"
    )
    account_versions = select_versions(
        accounts, "account_id", account_period, "funds_available", "territory"
    )
    return join_overlapping(
        contact_versions, account_versions, "account_id", contact_period, account_period
    ).select(
        "crm_contact_id",
        "contact_start",
        "account_start",
        "account_id",
        greatest("contact_start", "account_start").alias("valid_from"),
        least("contact_end", "account_end").alias("valid_to"),
        "rep_crd",
        "funds_available",
        "territory",
    )


def credit_investments(
    extracts: DataFrame, contacts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Attribute each investment to its sales rep's account, owner and territory as of the end of the deposit day."""
    fact_cols = ["investment_id", "deposit_date", "original_capital"]
    investments = current_investments(extracts).select(
        *fact_cols, col("rep_contact_id").alias("crm_contact_id")
    )
    contact_versions = deduplicate_versions(contacts, "crm_contact_id")
    account_versions = deduplicate_versions(accounts, "account_id")
    with_account = join_at_close_of_day(
        investments, contact_versions, "crm_contact_id", "deposit_date", ["account_id"]
    )
    attributed = join_at_close_of_day(
        with_account,
        account_versions,
        "account_id",
        "deposit_date",
        ["owner_id", "territory"],
    )
    return attributed.select(
        *fact_cols,
        col("account_id").alias("credited_account_id"),
        "owner_id",
        "territory"
    )
