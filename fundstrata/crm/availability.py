"""Validation of investments against each firm's fund selling agreements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fundstrata.operators.joins import skew_join
from fundstrata.operators.quality import has_keys

_AVAILABILITY_KEY = ["account_id", "fund_name"]


def check_availability(investments: DataFrame, agreements: DataFrame) -> DataFrame:
    """Check whether each investment was covered by a selling agreement on its deposit date.

    The ``verdict`` is ``incomplete`` if the firm, fund or date is missing; ``covered`` if an agreement applies,
    with the lowest matching ``agreement_id``; ``not_available`` if the firm has agreements for the fund but none
    covers that date; and ``no_agreement`` otherwise.

    An agreement is valid from ``available_date`` (inclusive, unbounded if null) to ``unavailable_date``
    (exclusive). With no end date, it is valid only if ``is_available`` is true. Both sides are deduplicated by
    date before the join, so the cost per firm and fund is bounded by distinct dates rather than row counts.
    """
    deposit_date = col("deposit_date")
    start = col("available_date")
    end = col("unavailable_date")
    periods = agreements.groupBy(*_AVAILABILITY_KEY, start, end, "is_available").agg(
        F.min("record_id").alias("record_id")
    )
    is_covered = (start.isNull() | (start <= deposit_date)) & coalesce(
        deposit_date < end, col("is_available")
    )
    deposit_key = [*_AVAILABILITY_KEY, "deposit_date"]
    coverage = (
        skew_join(
            investments.filter(has_keys(deposit_key)).select(*deposit_key).distinct(),
            periods,
            _AVAILABILITY_KEY,
        )
        .groupBy(*deposit_key)
        .agg(
            F.min(when(is_covered, col("record_id"))).alias("agreement_id"),
            lit(True).alias("has_agreement"),
        )
    )
    verdict = (
        when(~has_keys(deposit_key), "incomplete")
        .when(col("agreement_id").isNotNull(), "covered")
        .when(col("has_agreement"), "not_available")
        .otherwise("no_agreement")
    )
    joined = skew_join(investments, coverage, deposit_key, "left")
    return joined.select(
        "investment_id",
        *deposit_key,
        "original_capital",
        verdict.alias("verdict"),
        "agreement_id"
    )
