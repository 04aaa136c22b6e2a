"""Market analytics on the vendor extracts: rollups, transitions and reconciliation."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    inline,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
)

from fundstrata.advisors.backfill import SEGMENT_KEYS
from fundstrata.advisors.campaign import (
    OPPORTUNITY_ZONES,
    Campaign,
    exclude_placeholders,
    is_placeholder,
)
from fundstrata.functions.dates import date_literal
from fundstrata.functions.numbers import is_finite, zero_if_null
from fundstrata.operators.frames import distinct_dates, with_next_date
from fundstrata.operators.joins import skew_join
from fundstrata.operators.quality import drop_null_keys
from fundstrata.operators.ranking import with_quintile

QUINTILE_PERCENTS = (20, 40, 60, 80)
AUM_TOLERANCE = 1.0

# Rollup levels from finest to coarsest grain, mapped to the grouping column each one adds.
_ROLLUP_LEVELS = {
    "firm": "firm_crd",
    "territory": "territory_name",
    "channel": "channel_name",
}


def market_rollup(overall: DataFrame) -> DataFrame:
    """Roll up monthly advisor counts, AUM, sales and redemptions at four levels, with placeholder AUM separate."""
    dimensions = list(_ROLLUP_LEVELS.values())[::-1]
    group_cols = ["as_of_date", *dimensions]

    def null_if_placeholder(name: str) -> Column:
        return when(~is_placeholder(), col(name))

    level = coalesce(
        *(when(grouping(dim) == 0, name) for name, dim in _ROLLUP_LEVELS.items()),
        lit("all"),
    )
    measures = {
        "advisors": count_distinct(null_if_placeholder("contact_id")),
        **{
            name: zero_if_null(F.sum(null_if_placeholder(name)))
            for name in ("aum", "sales_12mo", "reds_12mo")
        },
        "house_aum": zero_if_null(F.sum(when(is_placeholder(), col("aum")))),
    }
    return (
        drop_null_keys(overall, ["as_of_date"])
        .distinct()
        .groupingSets(
            [group_cols[:depth] for depth in range(1, len(group_cols) + 1)], *group_cols
        )
        .agg(
            level.alias("rollup_level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("as_of_date", "rollup_level", *dimensions, *measures)
    )


def quintile_transitions(overall: DataFrame, end_date: dt.date | None) -> DataFrame:
    """Count advisor transitions between AUM quintiles across consecutive months.

    The quintile is 0 for unranked advisors and null for advisors missing from a month.
    """
    advisors = exclude_placeholders(overall).filter(
        col("as_of_date") <= date_literal(end_date)
    )
    advisors = drop_null_keys(advisors, ["contact_id"])
    months = distinct_dates(advisors, "as_of_date")
    scored = with_quintile(
        advisors.groupBy("as_of_date", "contact_id").agg(
            F.min("rank_aum").alias("rank_aum")
        ),
        "quintile",
        [col("rank_aum"), col("contact_id")],
        within=["as_of_date"],
        eligible=col("rank_aum").isNotNull(),
    )
    transitions = monthly_transitions(scored.fillna({"quintile": 0}), months)
    return transitions.groupBy("as_of_date", "from_quintile", "to_quintile").agg(
        count("*").alias("advisors")
    )


def monthly_transitions(scores: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Return each advisor's best previous and current ``quintile`` (null if absent) for each month after the first."""

    def build_transition(date_col: str, origin: Column, target: Column) -> Column:
        return struct(
            col(date_col).alias("as_of_date"),
            origin.alias("origin"),
            target.alias("target"),
        )

    # Each month's quintile is the target of one transition and the origin of the next.
    score = col("quintile")
    null_int = lit(None).cast("int")
    endpoints = array(
        build_transition("as_of_date", null_int, score),
        build_transition("next_date", score, null_int),
    )
    return (
        with_next_date(scores, "as_of_date", months, "next_date")
        .select("contact_id", inline(endpoints))
        .filter(col("as_of_date") > date_literal(min(months, default=None)))
        .groupBy("as_of_date", "contact_id")
        .agg(
            F.max("origin").alias("from_quintile"), F.max("target").alias("to_quintile")
        )
    )


def quintile_cutoffs(vehicle: DataFrame) -> DataFrame:
    """Compute approximate AUM quintile boundaries per month and segment, with at most 0.01% rank error."""
    quantiles = array(*(lit(percent / 100) for percent in QUINTILE_PERCENTS))
    return (
        drop_null_keys(vehicle, SEGMENT_KEYS)
        .filter(is_finite("aum"))
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("row_count"),
            percentile_approx("aum", quantiles, 10_000).alias("cutoff"),
        )
        .withColumn("pct", array(*map(lit, QUINTILE_PERCENTS)))
        .select(*SEGMENT_KEYS, "row_count", inline(arrays_zip("pct", "cutoff")))
        .select(*SEGMENT_KEYS, "pct", "row_count", "cutoff")
    )


def find_firm_changes(
    overall: DataFrame, accounts: DataFrame, campaign: Campaign = OPPORTUNITY_ZONES
) -> DataFrame:
    """Return advisors whose firm changed since their previous record, with each firm's campaign eligibility."""
    # The input is pre-aggregated, so each window partition has at most one row per month.
    advisor_window = Window.partitionBy("contact_id").orderBy("as_of_date")
    changes = (
        drop_null_keys(overall, ["contact_id", "as_of_date", "firm_crd"])
        .groupBy("contact_id", "as_of_date")
        .agg(F.max("firm_crd").alias("to_firm_crd"), F.max("aum").alias("aum"))
        .select(
            "contact_id",
            "as_of_date",
            lag("as_of_date").over(advisor_window).alias("previous_date"),
            lag("to_firm_crd").over(advisor_window).alias("from_firm_crd"),
            "to_firm_crd",
            "aum",
        )
        .filter(col("from_firm_crd") != col("to_firm_crd"))
    )
    eligible_firms = campaign.selling_firms(accounts).withColumn("eligible", lit(True))
    for join_key, flag in [
        ("from_firm_crd", "from_eligible"),
        ("to_firm_crd", "to_eligible"),
    ]:
        changes = skew_join(
            changes, eligible_firms.toDF(join_key, flag), [join_key], "left"
        ).fillna({flag: False})
    return changes


def reconcile_assets(overall: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Return the advisor-months whose total per-product AUM does not reconcile with the overall extract."""
    key_cols = ["as_of_date", "contact_id"]

    def select_aum(extract: DataFrame, name: str) -> DataFrame:
        return (
            drop_null_keys(extract, key_cols)
            .distinct()
            .select(*key_cols, "aum", lit(name).alias("extract"))
        )

    filters = {name: col("extract") == name for name in ("overall", "vehicle")}
    totals = {f"{name}_rows": count_if(cond) for name, cond in filters.items()}
    totals |= {
        f"{name}_aum": zero_if_null(F.sum(when(cond, col("aum"))))
        for name, cond in filters.items()
    }
    discrepancy = (
        when(col("overall_rows") == 0, "no_overall")
        .when(col("overall_rows") > 1, "several_overall")
        .when((col("vehicle_rows") == 0) & (col("overall_aum") > 0), "no_vehicle")
        .when(
            F.abs(col("overall_aum") - col("vehicle_aum")) > AUM_TOLERANCE, "mismatch"
        )
    )
    return (
        select_aum(overall, "overall")
        .union(select_aum(vehicle, "vehicle"))
        .groupBy(*key_cols)
        .agg(*(total.alias(name) for name, total in totals.items()))
        .select(*key_cols, discrepancy.alias("problem"), *totals)
        .filter(col("problem").isNotNull())
    )
