"""Campaign list diagnostics for sales teams: duplicate advisors and top-quintile changes."""

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from fundstrata.advisors.backfill import segment_quintiles
from fundstrata.advisors.campaign import (
    OPPORTUNITY_ZONES,
    Campaign,
    exclude_placeholders,
    filter_month,
)
from fundstrata.advisors.market import monthly_transitions
from fundstrata.functions.parsing import tolerant_id
from fundstrata.operators.frames import distinct_dates
from fundstrata.operators.joins import skew_join
from fundstrata.operators.quality import drop_null_keys

TOP_QUINTILE = 5


def find_duplicate_advisors(
    overall: DataFrame,
    vehicle: DataFrame,
    firms: DataFrame,
    identities: DataFrame,
    as_of: dt.date | None,
    campaign: Campaign = OPPORTUNITY_ZONES,
) -> DataFrame:
    """Return advisors with multiple rows in a month of the advisor mart, with match counts per source.

    The mart keeps every combination of join matches, and each row counts toward the quintiles. This check
    only counts matches, so it is cheap to run beforehand even when join fan-out would explode the mart.
    """
    products = filter_month(vehicle, as_of).filter(campaign.in_segment())
    lookups = {
        "firm_rows": firms.select(tolerant_id("firm_crd").alias("firm_crd")),
        "contact_rows": identities.select(
            tolerant_id("crd_number").alias("crd_number")
        ),
        "product_rows": products.select("crd_number"),
    }
    advisors = drop_null_keys(
        exclude_placeholders(filter_month(overall, as_of)), ["contact_id"]
    )
    for name, lookup in lookups.items():
        match_counts = lookup.groupBy(*lookup.columns).agg(count("*").alias(name))
        advisors = skew_join(advisors, match_counts, lookup.columns, "left").fillna(
            {name: 0}
        )
    fan_out = math.prod(greatest(name, lit(1)) for name in lookups)
    source_counts = [
        count("*").alias("extract_rows"),
        *(F.max(name).alias(name) for name in lookups),
    ]
    return (
        advisors.groupBy("contact_id")
        .agg(F.sum(fan_out).alias("mart_rows"), *source_counts)
        .filter("mart_rows > 1")
    )


def top_quintile_changes(
    vehicle: DataFrame, campaign: Campaign = OPPORTUNITY_ZONES
) -> DataFrame:
    """Return advisors who ``entered`` or ``left`` the segment's top sales quintile each month, using their best row."""
    segment = vehicle.filter(campaign.in_segment())
    scores = drop_null_keys(segment_quintiles(segment), ["contact_id"])
    was_top, is_top = (
        col(name).eqNullSafe(TOP_QUINTILE) for name in ("from_quintile", "to_quintile")
    )
    transitions = monthly_transitions(
        scores, distinct_dates(segment, "as_of_date")
    ).filter(was_top != is_top)
    return transitions.withColumn("change", when(is_top, "entered").otherwise("left"))
