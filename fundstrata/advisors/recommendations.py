"""Product segment recommendations using item-based collaborative filtering."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from fundstrata.advisors.models import HOLDING_KEY
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import top_per_key
from fundstrata.operators.quality import drop_null_keys
from fundstrata.session import materialize

# Smoothing pseudocount added to the holder count, so rarely held segments do not produce high affinities.
_PRIOR_HOLDERS = 5
MAX_SEGMENTS = 5_000


def recommend_segments(vehicle: DataFrame, as_of: dt.date, top_n: int = 3) -> DataFrame:
    """Recommend the ``top_n`` segments per advisor, excluding those held up to ``as_of``.

    A candidate's score is the sum, over the advisor's segments, of the smoothed share of each segment's
    holders who also hold the candidate. Popularity breaks ties and is the fallback for short lists.

    Advisors with the same set of segments get the same recommendations, so the model uses distinct sets
    weighted by advisor count. Its size depends on the product catalogue, not on the number of advisors.

    Raises:
        ValueError: If there are over ``MAX_SEGMENTS`` segments, which indicates bad data in the segment columns.
    """
    held_segments = sort_array(collect_set(struct("asset_class", "vehicle_wrapper")))
    history = drop_null_keys(vehicle, HOLDING_KEY).filter(col("as_of_date") <= as_of)
    if (
        history.select("asset_class", "vehicle_wrapper").distinct().count()
        > MAX_SEGMENTS
    ):
        raise ValueError(f"There are over {MAX_SEGMENTS:,} product segments.")
    advisors = materialize(
        history.groupBy("contact_id").agg(held_segments.alias("held"))
    )
    portfolios = materialize(advisors.groupBy("held").agg(count("*").alias("advisors")))
    holdings = portfolios.withColumn("segment", explode("held"))

    holder_counts = holdings.groupBy("segment").agg(F.sum("advisors").alias("holders"))
    # Scale to integer millionths so that scores are deterministic regardless of summation order.
    affinity = F.round(1e6 * col("both") / (col("holders") + _PRIOR_HOLDERS)).cast(
        "bigint"
    )
    affinities = (
        holdings.withColumn("choice", explode("held"))
        .groupBy("segment", "choice")
        .agg(F.sum("advisors").alias("both"))
        .join(holder_counts, "segment")
        .select("segment", "choice", affinity.alias("score"))
    )
    # An unpartitioned window is safe here: the input has only one row per segment.
    popularity_window = Window.orderBy(desc("holders"), "segment")
    popularity = holder_counts.select(
        col("segment").alias("choice"),
        row_number().over(popularity_window).alias("place"),
    )

    related = skew_join(holdings, affinities.join(popularity, "choice"), ["segment"])
    fallback_ranks = portfolios.withColumn(
        "place", explode(sequence(lit(1), size("held") + top_n))
    )
    fallback = skew_join(fallback_ranks, popularity, ["place"]).withColumn(
        "score", lit(0)
    )
    candidates = (
        related.unionByName(fallback, allowMissingColumns=True)
        .filter(~array_contains("held", col("choice")))
        .groupBy("held", "choice", "place")
        .agg(F.sum("score").alias("score"))
    )
    recommendations = top_per_key(
        candidates, ["held"], [desc("score"), "place"], top_n, "choice_rank"
    )
    return skew_join(advisors, recommendations, ["held"]).select(
        "contact_id", "choice_rank", "choice.*"
    )
