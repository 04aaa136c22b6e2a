"""Incremental aggregates that stay exact with duplicate, updated, deleted or late-arriving records.

Spark's streaming aggregation cannot retract rows, and without a watermark it never evicts state. Each job
therefore stores its records in a state table, and a micro-batch recomputes only the affected groups.

Every job commits its aggregate before its state table. If it fails in between, the replayed batch
skips the committed aggregate and updates the still unchanged state table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, when

from fundstrata.crm.versions import (
    INVESTMENT_ORDER,
    current_investments,
    open_live_rows,
)
from fundstrata.feed.monitoring import is_failed_or_skipped, succeeded
from fundstrata.functions.dates import utc_day
from fundstrata.functions.numbers import money_total
from fundstrata.functions.parsing import mail_address
from fundstrata.marketing.replication import REVISION_ORDER
from fundstrata.operators.frames import distinct_dates
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import latest_per_key
from fundstrata.operators.quality import has_keys
from fundstrata.operators.upserts import as_tombstones, upsert_latest
from fundstrata.sources.tables import Table
from fundstrata.streaming.batches import write_available_batches, is_batch_committed
from fundstrata.warehouse import Warehouse

OUTCOME_COUNTS = "rollups/outcome_counts"
FUND_CAPITAL = "rollups/fund_capital"
CLICK_LEADS = "rollups/click_leads"


def _stored_records(state_table: Table, batch_df: DataFrame, key: str) -> DataFrame:
    """Look up the previously stored records for the keys in the batch."""
    return state_table.lookup(batch_df.select(key).distinct(), [key])


def stream_outcome_counts(audit_df: DataFrame, warehouse: Warehouse) -> None:
    """Maintain success and failure counts per domain and day. Duplicate audit rows are counted once."""
    group_cols = ["api_domain", "run_day"]
    counts = warehouse.table(OUTCOME_COUNTS)
    state_table = warehouse.table("state/audit_rows", "run_day")

    def count_outcomes(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            count("*").alias("entries"),
            count_if(succeeded()).alias("succeeded"),
            count_if(col("status").startswith("FAILED")).alias("failed"),
            count_if(col("status").startswith("SKIPPED")).alias("skipped"),
            count_if(succeeded() & (col("error_message") != "")).alias("recovered"),
            F.max(when(is_failed_or_skipped(), col("created_timestamp"))).alias(
                "last_failure"
            ),
        )

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        if not is_batch_committed(counts, progress):
            days = distinct_dates(batch_df, "run_day")
            recomputed_df = count_outcomes(
                state_table.read(days).unionByName(batch_df).distinct()
            )
            counts.overwrite(
                counts.read()
                .filter(~col("run_day").isin(days))
                .unionByName(recomputed_df),
                progress,
            )
        state_table.append(batch_df, progress)

    dated_df = audit_df.withColumn("run_day", utc_day("created_timestamp"))
    state_table.create_like(dated_df)
    counts.create_like(count_outcomes(dated_df))
    write_available_batches(dated_df, state_table, process_batch, cache=True)


def stream_fund_capital(extracts_df: DataFrame, warehouse: Warehouse) -> None:
    """Maintain the capital raised per fund and month as investments are updated, reassigned or deleted.

    Each batch retracts the previous contributions of its investments and adds their current ones.
    """
    group_cols = ["fund_name", "deposit_month"]
    amount_cols = ["original_capital", "current_capital"]
    totals = warehouse.table(FUND_CAPITAL)
    state_table = warehouse.table("state/investments")

    def get_contributions(df: DataFrame, sign: int) -> DataFrame:
        signed_amounts = ((col(name) * sign).alias(name) for name in amount_cols)
        return current_investments(df).select(
            *group_cols, lit(sign).alias("investments"), *signed_amounts
        )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sums = (money_total(name).alias(name) for name in amount_cols)
        return df.groupBy(*group_cols).agg(
            F.sum("investments").alias("investments"), *sums
        )

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        if not is_batch_committed(totals, progress):
            previous_df = _stored_records(state_table, batch_df, "investment_id")
            delta_df = get_contributions(previous_df, -1).union(
                get_contributions(previous_df.unionByName(batch_df), 1)
            )
            totals.overwrite(
                aggregate_totals(totals.read().union(delta_df)).filter(
                    col("investments") > 0
                ),
                progress,
            )
        upsert_latest(
            state_table, batch_df, ["investment_id"], INVESTMENT_ORDER, progress
        )

    investments_df = extracts_df.withColumn(
        "deposit_month", trunc("deposit_date", "month")
    )
    investments_df = investments_df.select(
        "investment_id", *INVESTMENT_ORDER, "is_deleted", *group_cols, *amount_cols
    )
    state_table.create_like(investments_df)
    totals.create_like(aggregate_totals(get_contributions(state_table.read(), 1)))
    write_available_batches(investments_df, state_table, process_batch, cache=True)


def stream_click_leads(
    syncs_df: DataFrame, contacts_df: DataFrame, warehouse: Warehouse
) -> None:
    """Maintain one lead per campaign and recipient who clicked, linked to the lowest CRM contact ID for that email.

    A revision can remove a lead's first or last click, so affected leads are recomputed from their clicks.
    """
    lead_keys = ["campaign_id", "recipient"]
    leads = warehouse.table(CLICK_LEADS)
    state_table = warehouse.table("state/mail_events")
    contacts_by_email = open_live_rows(contacts_df).groupBy(
        mail_address("email").alias("recipient")
    )
    contacts_by_email = contacts_by_email.agg(
        F.min("crm_contact_id").alias("crm_contact_id")
    )

    def aggregate_leads(clicks_df: DataFrame) -> DataFrame:
        click_stats_df = clicks_df.groupBy(*lead_keys).agg(
            count("*").alias("clicks"),
            F.min("occurred_at").alias("first_click"),
            F.max("occurred_at").alias("last_click"),
        )
        return skew_join(click_stats_df, contacts_by_email, ["recipient"], "left")

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        if not is_batch_committed(leads, progress):
            revisions_df = _stored_records(
                state_table, batch_df, "record_id"
            ).unionByName(batch_df)
            affected_leads_df = (
                revisions_df.filter("is_click").select(*lead_keys).distinct()
            )
            changed_ids_df = batch_df.select("record_id").distinct()
            unchanged_df = (
                state_table.read()
                .filter("is_click")
                .join(changed_ids_df, "record_id", "left_anti")
            )
            clicks_df = skew_join(
                unchanged_df, affected_leads_df, lead_keys, "left_semi"
            ).unionByName(
                latest_per_key(revisions_df, ["record_id"], REVISION_ORDER).filter(
                    "is_click"
                )
            )
            recomputed_df = aggregate_leads(clicks_df).unionByName(
                as_tombstones(affected_leads_df, lead_keys), allowMissingColumns=True
            )
            leads.merge(recomputed_df, lead_keys, progress=progress)
        upsert_latest(state_table, batch_df, ["record_id"], REVISION_ORDER, progress)

    events_df = syncs_df.filter(col("object_name") == "email_events").withColumn(
        "recipient", mail_address("recipient")
    )
    is_click = col("event_type").eqNullSafe("CLICK") & has_keys(
        [*lead_keys, "occurred_at"]
    )
    events_df = events_df.select(
        "record_id",
        *REVISION_ORDER,
        *lead_keys,
        "occurred_at",
        is_click.alias("is_click")
    )
    state_table.create_like(events_df)
    leads.create_like(aggregate_leads(state_table.read()), lead_keys)
    write_available_batches(events_df, state_table, process_batch, cache=True)
