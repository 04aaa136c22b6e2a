"""Email eligibility, campaign funnel and reach metrics, and last-touch investment attribution.

All functions expect marketing records deduplicated to their latest revision.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from fundstrata.crm.versions import current_records, open_live_rows
from fundstrata.functions.dates import utc_day
from fundstrata.functions.numbers import distinct_sketch, money_total, zero_if_null
from fundstrata.functions.parsing import mail_address
from fundstrata.operators.frames import union_all
from fundstrata.operators.joins import skew_join

ATTRIBUTION_DAYS = 30
REACH_DAYS = 30

# Maps each email funnel stage to its event type.
MAIL_STAGES = {
    "sent": "SENT",
    "delivered": "DELIVERED",
    "bounced": "BOUNCE",
    "opened": "OPEN",
    "clicked": "CLICK",
}


def _is_object(object_name: str) -> Column:
    return col("object_name") == object_name


def is_mail_event(*event_types: str) -> Column:
    """Return a predicate matching email events of the given types."""
    return _is_object("email_events") & col("event_type").isin(*event_types)


def classify_mail_eligibility(
    advisors: DataFrame, contacts: DataFrame, records: DataFrame
) -> DataFrame:
    """Classify each advisor email address as ``opted_out``, ``unsubscribed``, ``bounced`` or ``mailable``.

    Signals from all sources are unioned and aggregated by address in one step, so heavily
    repeated addresses cause no skew or join fan-out.
    """

    def select_signals(df: DataFrame, address_col: str, **signals: Column) -> DataFrame:
        return df.select(
            mail_address(address_col).alias("email_address"),
            *(v.alias(k) for k, v in signals.items()),
        )

    is_subscription_change = _is_object("email_subscription_change")
    subscription_change = when(
        is_subscription_change, struct("occurred_at", "record_id", "event_type")
    )
    opted_out_contacts = open_live_rows(contacts).filter(col("has_opted_out_of_email"))
    eligibility_events = records.filter(
        is_subscription_change | is_mail_event("BOUNCE")
    )
    sources = [
        select_signals(
            advisors, "email_address", listed=lit(True), contact_id=col("contact_id")
        ),
        select_signals(opted_out_contacts, "email", opted_out=lit(True)),
        select_signals(
            eligibility_events,
            "recipient",
            change=subscription_change,
            bounced=~is_subscription_change,
        ),
    ]
    eligibility = (
        when(bool_or("opted_out"), "opted_out")
        .when(F.max("change")["event_type"] == "UNSUBSCRIBED", "unsubscribed")
        .when(bool_or("bounced"), "bounced")
        .otherwise("mailable")
    )
    return (
        union_all(sources, fill_missing=True)
        .filter(col("email_address").isNotNull())
        .groupBy("email_address")
        .agg(
            F.min("contact_id").alias("contact_id"),
            eligibility.alias("verdict"),
            bool_or("listed").alias("listed"),
        )
        .filter("listed")
        .drop("listed")
    )


def campaign_funnel(records: DataFrame) -> DataFrame:
    """Compute each campaign's distinct address count per funnel stage, spend, budget and click rate."""
    stages = {
        name: is_mail_event(event_type) for name, event_type in MAIL_STAGES.items()
    }
    stages["submitted"] = _is_object("form_submissions")
    amounts = {
        "spend": "marketing_campaign_spend",
        "budget": "marketing_campaign_budget",
    }
    address = mail_address("recipient")
    # Pre-aggregate by address: six distinct counts would shuffle every event six times.
    per_address = (
        records.filter(col("campaign_id").isNotNull())
        .groupBy("campaign_id", address)
        .agg(
            *(
                bool_or(in_stage & address.isNotNull()).alias(name)
                for name, in_stage in stages.items()
            ),
            *(
                F.sum(when(_is_object(obj), col("amount"))).alias(name)
                for name, obj in amounts.items()
            ),
        )
    )
    return (
        per_address.groupBy("campaign_id")
        .agg(
            *(count_if(name).alias(name) for name in stages),
            *(money_total(name).alias(name) for name in amounts),
        )
        .withColumn("click_rate", try_divide("clicked", "delivered"))
    )


def daily_reach(records: DataFrame) -> DataFrame:
    """Compute event counts and approximate daily and 30-day distinct addresses per event type and day.

    One HyperLogLog sketch is built per day; the trailing window merges sketches instead of rescanning events.
    """
    address = mail_address("recipient")
    events = records.filter(
        is_mail_event("SENT", "OPEN", "CLICK") & address.isNotNull()
    )
    daily_sketches = (
        events.filter(col("occurred_at").isNotNull())
        .groupBy("event_type", utc_day("occurred_at").alias("event_day"))
        .agg(count("*").alias("event_count"), distinct_sketch(address).alias("sketch"))
    )
    window = (
        Window.partitionBy("event_type")
        .orderBy(unix_date("event_day"))
        .rangeBetween(1 - REACH_DAYS, 0)
    )
    return daily_sketches.withColumns(
        {
            "daily_reach": hll_sketch_estimate("sketch"),
            "reach_30d": hll_sketch_estimate(hll_union_agg("sketch").over(window)),
        }
    ).drop("sketch")


def attribute_investments(
    investments: DataFrame, contacts: DataFrame, records: DataFrame
) -> DataFrame:
    """Attribute each investment to the last email its rep opened or clicked in the 30 days before the deposit.

    Touches and deposits are each reduced to one row per address and day, then range-joined using 30-day
    bins. A deposit therefore joins to at most 60 rows, even for a very active rep or a shared mailbox.
    """
    rep_emails = current_records(contacts, "crm_contact_id").select(
        col("crm_contact_id").alias("rep_contact_id"),
        mail_address("email").alias("address"),
    )
    deposits = skew_join(investments, rep_emails, ["rep_contact_id"], "left")
    touch = struct("occurred_at", "record_id", "campaign_id", "event_type")
    daily_touches = (
        records.filter(is_mail_event("OPEN", "CLICK") & col("campaign_id").isNotNull())
        .groupBy(
            mail_address("recipient").alias("address"),
            utc_day("occurred_at").alias("day"),
        )
        .agg(count("*").alias("touches"), F.max(touch).alias("last"))
    )
    in_attribution_window = datediff("deposit_date", "day").between(1, ATTRIBUTION_DAYS)
    deposit_dates = deposits.select("address", "deposit_date").distinct()
    deposit_bin, touch_bin = (
        floor(unix_date(c) / ATTRIBUTION_DAYS) for c in ("deposit_date", "day")
    )
    attributions = (
        deposit_dates.withColumn("block", explode(array(deposit_bin - 1, deposit_bin)))
        .join(daily_touches.withColumn("block", touch_bin), ["address", "block"])
        .filter(in_attribution_window)
        .groupBy("address", "deposit_date")
        .agg(F.sum("touches").alias("touches"), F.max("last").alias("last"))
    )
    return skew_join(
        deposits, attributions, ["address", "deposit_date"], "left"
    ).select(
        "investment_id",
        "original_capital",
        "last.campaign_id",
        col("last.event_type").alias("touch_type"),
        col("last.occurred_at").alias("touched_at"),
        zero_if_null("touches").alias("touches"),
    )
