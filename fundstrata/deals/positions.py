"""The state of deal positions over time. A position is one investor's stake in a deal through one fund."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lead,
    struct,
    when,
)

from fundstrata.functions.dates import date_literal, utc_midnight
from fundstrata.functions.numbers import money_total
from fundstrata.functions.parsing import plain_amount
from fundstrata.operators.history import (
    FeedLayout,
    history_from_changes,
    latest_rows,
    filter_valid_rows,
)
from fundstrata.operators.latest import first_per_key, latest_per_key
from fundstrata.operators.quality import count_key_failures
from fundstrata.sources.tables import Table

POSITIONS = FeedLayout(
    keys=("deal_id", "investor_id", "fund_id"),
    values=(
        "investor_name",
        "deal_date",
        "deal_status",
        "industry",
        "deal_size_mn",
        "stake_pct",
        "notes",
    ),
    action="change_action",
)


def rebuild_history(changes: DataFrame, history: Table) -> None:
    """Overwrite the history table, recording the rows dropped by each key rule as counts under ``dropped``."""
    dropped_counts = count_key_failures(changes, POSITIONS.keys)
    history.overwrite(
        history_from_changes(changes, POSITIONS), {"dropped": dropped_counts}
    )


def open_positions(changes: DataFrame) -> DataFrame:
    """Return the keys of positions whose latest change is not a delete."""
    return (
        latest_rows(changes, POSITIONS.up_to())
        .filter(~POSITIONS.is_delete())
        .select(*POSITIONS.keys)
    )


def opening_dates(changes: DataFrame) -> DataFrame:
    """Return each position with ``opened_on``, the date of its first insert or update."""
    upserts = filter_valid_rows(changes, POSITIONS).filter(~POSITIONS.is_delete())
    return upserts.groupBy(*POSITIONS.keys).agg(
        F.min("snapshot_date").alias("opened_on")
    )


def investor_totals_as_of(
    changes: DataFrame, as_of_dates: Sequence[dt.date]
) -> DataFrame:
    """Aggregate each investor's open positions, deals and deal volume as of each date in a single pass.

    Dates are kept in wide format until the final step, so the aggregation shuffles no extra rows per date.

    Each position is first reduced to at most one narrow state row per as-of date, regardless of how often it changed.
    A single shuffle by deal and investor then serves both the position timeline window and the deal count.
    """
    as_of_dates, snapshot_date, partition_keys = (
        sorted(set(as_of_dates)),
        col("snapshot_date"),
        ["deal_id", "investor_id"],
    )
    first_date_idx = coalesce(
        *(when(snapshot_date <= day, idx) for idx, day in enumerate(as_of_dates))
    )
    layout = POSITIONS.up_to("deal_size_mn")
    order_cols = ["snapshot_date", *layout.arrival, "deleted", *layout.values]
    valid_changes = (
        filter_valid_rows(changes, POSITIONS)
        .filter(snapshot_date <= as_of_dates[-1])
        .select(*POSITIONS.keys, first_date_idx, snapshot_date, *layout.precedence())
        .toDF(*POSITIONS.keys, "first", *order_cols)
    )
    states = latest_per_key(
        valid_changes, [*POSITIONS.keys, "first"], order_cols
    ).select(
        *POSITIONS.keys, "first", "deleted", plain_amount("deal_size_mn").alias("size")
    )
    # Match the timeline window's ordering so both windows share a single sort.
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("fund_id", "first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_fund_counts, totals_per_date = {}, []
    for idx, day in enumerate(as_of_dates):
        is_open = expr(f"first <= {idx} AND {idx} < next")
        fund_count_col = f"funds{idx}"
        running_fund_counts[fund_count_col] = count_if(is_open).over(cumulative_window)
        totals_per_date.append(
            struct(
                date_literal(day).alias("day"),
                count_if(is_open).alias("open_positions"),
                # Count each deal once, on the investor's first fund with an open position on that date.
                count_if(is_open & (col(fund_count_col) == 1)).alias("deals"),
                money_total(when(is_open, col("size"))).alias("size_mn"),
            )
        )
    return (
        states.repartition(*partition_keys)
        .withColumn(
            "next",
            lead("first", default=len(as_of_dates)).over(POSITIONS.timeline("first")),
        )
        .filter(~col("deleted"))
        .withColumns(running_fund_counts)
        .groupBy("investor_id")
        .agg(array(*totals_per_date).alias("totals"))
        .select("investor_id", inline("totals"))
        .filter(col("open_positions") > 0)
    )


def find_restatements(changes: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Find positions whose state on ``as_of_date`` was restated by changes loaded after that day ended."""
    is_on_time = col("load_dts") < utc_midnight(date_literal(as_of_date) + 1)
    change_struct = struct(
        "snapshot_date",
        *POSITIONS.arrival,
        POSITIONS.is_delete().alias("deleted"),
        POSITIONS.payload().alias("state"),
    )

    def get_state(latest_change: Column) -> Column:
        return when(~latest_change["deleted"], latest_change["state"])

    latest_on_time = F.max(when(is_on_time, change_struct))
    latest_late_arrival = F.max(when(~is_on_time, change_struct))
    reported = col("reported")
    restated = col("restated")
    change_type = (
        when(reported.isNull(), "added")
        .when(restated.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        filter_valid_rows(changes, POSITIONS)
        .filter(col("snapshot_date") <= as_of_date)
        .groupBy(*POSITIONS.keys)
        .agg(
            get_state(latest_on_time).alias("reported"),
            get_state(greatest(latest_on_time, latest_late_arrival)).alias("restated"),
        )
        .filter(~reported.eqNullSafe(restated))
        .select(
            *POSITIONS.keys,
            change_type.alias("difference"),
            reported["deal_status"].alias("reported_status"),
            reported["deal_size_mn"].alias("reported_size"),
            restated["deal_status"].alias("restated_status"),
            restated["deal_size_mn"].alias("restated_size"),
        )
    )


def investor_activity(changes: DataFrame) -> DataFrame:
    """Summarize each investor's open positions (count, distinct deals, top industry) and latest change date."""
    is_open = ~POSITIONS.is_delete()
    states = latest_rows(changes, POSITIONS.up_to("industry"))
    totals = states.groupBy("investor_id").agg(
        count_if(is_open).alias("open_positions"),
        count_distinct(when(is_open, col("deal_id"))).alias("deals"),
        F.max("snapshot_date").alias("last_change"),
    )
    industry_counts = (
        states.filter(is_open & col("industry").isNotNull())
        .groupBy("investor_id", "industry")
        .count()
    )
    top_industries = first_per_key(
        industry_counts, ["investor_id"], [desc("count"), "industry"]
    )
    return totals.join(
        top_industries.select("investor_id", col("industry").alias("top_industry")),
        "investor_id",
        "left",
    )
