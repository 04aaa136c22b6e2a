"""Exact quantile scores without sorting an entire ranking in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from fundstrata.functions.names import quote_identifiers
from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize, run_concurrently


def with_quintile(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    *,
    within: Sequence[str] = (),
    eligible: Column | None = None,
    groups: int = 5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score the sorted rows from ``groups`` (first) down to 1 (last), as ``groups + 1 - NTILE``.

    Rows are ranked separately for each value of ``within``. Rows that are not ``eligible`` are excluded
    from the ranking and score null. If ``keep`` is given, only the ``keep`` and ``within`` columns are
    returned with the score.

    A window would shuffle each ranking into a single task. Instead, one range sort distributes all
    rankings evenly across the cluster, and a row's position is its index within its partition plus
    the ranking's row count in preceding partitions.
    """
    group_cols = [*within, "__eligible"]
    flagged_df = df.withColumns(
        {
            "__eligible": (
                lit(True) if eligible is None else coalesce(eligible, lit(False))
            ),
            # Tiebreaker that lets the range sort split a long run of tied rows across partitions.
            "__origin": spark_partition_id(),
        }
    )
    # Materialize, because recomputing the range sort could produce different partition boundaries.
    sorted_df = materialize(
        flagged_df.orderBy(*group_cols, *order_by, "__origin")
        .select(
            *quote_identifiers(
                dict.fromkeys([*(df.columns if keep is None else keep), *group_cols])
            )
        )
        .withColumns(
            {"__block": spark_partition_id(), "__place": monotonically_increasing_id()}
        )
    )
    offsets_df = _block_offsets(sorted_df, group_cols)
    # A single ranking has at most two offsets per partition, so it is safe to broadcast.
    # For multiple rankings, Spark picks the join strategy from the materialized size.
    offsets_df = materialize(offsets_df) if within else broadcast(offsets_df)
    bucket_index = _group_index(col("__place") + col("__shift"), col("__size"), groups)
    return (
        skew_join(sorted_df, offsets_df, [*group_cols, "__block"], nulls_match=True)
        .withColumn(
            output_col, when(col("__eligible"), groups - bucket_index).cast("int")
        )
        .drop("__eligible", "__block", "__place", "__shift", "__size")
    )


def with_quintiles(
    df: DataFrame, rankings: Mapping[str, tuple[Column, Sequence[Column]]]
) -> DataFrame:
    """Add a score column for each named ranking, given as (eligibility condition, sort order).

    Ineligible rows score null. The input is materialized once. Each ranking sorts only its eligible rows
    and retains only their row IDs, which also break ties consistently across all rankings.
    """
    indexed_df = materialize(df.withColumn("__row", monotonically_increasing_id()))

    def compute_scores(name: str) -> DataFrame:
        eligible, order_by = rankings[name]
        return with_quintile(
            indexed_df.filter(eligible), name, [*order_by, col("__row")], keep=["__row"]
        )

    result_df = indexed_df
    for scores_df in run_concurrently(df.sparkSession, compute_scores, rankings):
        result_df = result_df.join(scores_df, "__row", "left")
    return result_df.drop("__row")


def _block_offsets(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute, per ranking and partition, the ranking's size and the offset from row ID to zero-based position."""
    partition_stats_df = sorted_df.groupBy(*group_cols, "__block").agg(
        count("*").alias("__rows"), F.min("__place").alias("__first")
    )
    ranking_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("__rows").over(ranking_window.orderBy("__block")) - col(
        "__rows"
    )
    return partition_stats_df.select(
        *group_cols,
        "__block",
        (preceding_count - col("__first")).alias("__shift"),
        F.sum("__rows").over(ranking_window).alias("__size"),
    )


def _group_index(position: Column, row_count: Column, groups: int) -> Column:
    """Return a position's zero-based NTILE bucket. Buckets are as even as possible, with larger ones first."""
    remainder = row_count % groups
    base_size = call_function("div", row_count, lit(groups))
    return when(
        position < remainder * (base_size + 1),
        call_function("div", position, base_size + 1),
    ).otherwise(call_function("div", position - remainder, base_size))
