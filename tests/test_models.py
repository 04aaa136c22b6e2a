"""Test the ML models for accuracy on held-out outcomes, data leakage and determinism."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from fundstrata.advisors import models, queries
from fundstrata.advisors.recommendations import recommend_segments
from fundstrata.sources.inputs import read_input
from tests.support import to_multiset, day, create_input_df, run_sql, collect_tuples

JANUARY, MARCH, MAY, JUNE = (
    dt.date(2025, *month_day) for month_day in [(1, 31), (3, 31), (5, 31), (6, 30)]
)


def compute_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    ("data", "tolerance"), [("rough_data", 0.08), ("medium_data", 0.02)]
)
def test_purchase_propensity_auc_is_comparable_to_frequency_baseline(
    request, spark, data, tolerance
):
    data_dir = request.getfixturevalue(data)
    ground_truth_sql = f"""
        SELECT contact_id, coalesce(max(sales_frequency) FILTER (as_of_date = '{MAY}'), 0) AS frequency,
            bool_or(coalesce(try_strptime(split_part(replace(trim(last_purchase), 'T', ' '), ' ', 1),
                ['%Y-%m-%d', '%m/%d/%Y']) > '{MAY}', false)) FILTER (as_of_date = '{JUNE}') AS did_buy
        FROM advisor_overall WHERE contact_id IS NOT NULL
        GROUP BY contact_id HAVING bool_or(as_of_date = '{MAY}')"""
    scores = queries.purchase_propensity(spark, data_dir).toArrow()
    expected = run_sql(ground_truth_sql, data_dir)
    assert to_multiset(scores.select(["contact_id", "bought"])) == to_multiset(
        expected.select(["contact_id", "did_buy"])
    )
    assert scores.to_pandas().propensity.between(0, 1).all()
    labeled = scores.to_pandas().merge(expected.to_pandas()).dropna()
    assert (
        compute_auc(labeled.propensity, labeled.bought)
        >= compute_auc(labeled.frequency, labeled.bought) - tolerance
    )
    assert labeled.propensity.mean() == pytest.approx(labeled.bought.mean(), abs=0.1)


def test_purchase_propensity_is_independent_of_future_rows_and_partitioning(
    spark, small_data
):
    overall_df = read_input(spark, small_data, "advisor_overall")
    through_may_df = overall_df.where(col("as_of_date") <= MAY).repartition(5)
    scores = [
        to_multiset(models.predict_purchase_propensity(df, MAY).drop("bought"))
        for df in (overall_df, through_may_df)
    ]
    assert scores[0] == scores[1]


@pytest.mark.parametrize(
    ("data", "tolerance"), [("rough_data", 0.08), ("medium_data", 0.02)]
)
def test_redemption_risk_auc_is_comparable_to_frequency_baseline(
    request, spark, data, tolerance
):
    data_dir = request.getfixturevalue(data)
    ground_truth_sql = f"""
        SELECT contact_id, asset_class, vehicle_wrapper, count(later.reds_rank_90day) > 0 AS redeemed,
            coalesce(max(earlier.reds_frequency), 0) AS frequency
        FROM advisor_vehicle earlier JOIN advisor_vehicle later USING (contact_id, asset_class, vehicle_wrapper)
        WHERE earlier.as_of_date = '{MARCH}' AND later.as_of_date = '{JUNE}' GROUP BY ALL"""
    scores = queries.redemption_risk(spark, data_dir).toArrow()
    expected = run_sql(ground_truth_sql, data_dir)
    assert to_multiset(scores.drop_columns("risk")) == to_multiset(
        expected.drop_columns("frequency")
    )
    holdings = scores.to_pandas().merge(expected.to_pandas())
    assert holdings.risk.between(0, 1).all()
    assert (
        compute_auc(holdings.risk, holdings.redeemed)
        >= compute_auc(holdings.frequency, holdings.redeemed) - tolerance
    )
    assert holdings.risk.mean() == pytest.approx(holdings.redeemed.mean(), abs=0.05)


def test_advisor_labels_affect_only_other_advisors_scores(spark, small_data):
    vehicle_df = read_input(spark, small_data, "advisor_vehicle")
    original_scores = {
        row[:3]: row[3]
        for row in collect_tuples(
            models.predict_redemption_risk(vehicle_df, MARCH, JUNE)
        )
    }
    advisor = min(original_scores)[0]
    rank = col("reds_rank_90day")
    flipped_rank = when(col("contact_id") != advisor, rank).when(rank.isNull(), 1.0)
    rescored_df = models.predict_redemption_risk(
        vehicle_df.withColumn("reds_rank_90day", flipped_rank), MARCH, JUNE
    )
    affected_advisors = {
        row[0]
        for row in collect_tuples(rescored_df)
        if row[3] != original_scores[row[:3]]
    }
    assert affected_advisors and advisor not in affected_advisors


def test_models_return_valid_scores_for_degenerate_training_data(spark):
    rows = [
        {"contact_id": n, "as_of_date": date, "aum": math.nan}
        for n in range(4)
        for date in (MARCH, JUNE)
    ]
    risk_df = models.predict_redemption_risk(
        create_input_df(
            spark, "advisor_vehicle", rows, asset_class="a", vehicle_wrapper="w"
        ),
        MARCH,
        JUNE,
    )
    propensity_df = models.predict_purchase_propensity(
        create_input_df(spark, "advisor_overall", rows), MARCH
    )
    scores = [
        score
        for (score,) in collect_tuples(
            risk_df.select("risk").union(propensity_df.select("propensity"))
        )
    ]
    assert len(scores) == 8 and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("data", ["rough_data", "medium_data"])
def test_segments_converge_with_lower_inertia_than_aum_quintiles(request, spark, data):
    advisors = queries.advisor_segments(spark, request.getfixturevalue(data)).toPandas()
    advisors = advisors.sort_values(["log_aum", "contact_id"], ignore_index=True)
    features = advisors[list(models.SEGMENT_FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(advisors.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert advisors.contact_id.is_unique and list(centroids.index) == [1, 2, 3, 4, 5]
    assert (distances.argmin(axis=1) + 1 == advisors.segment).mean() >= 0.97
    assert compute_inertia(advisors.segment) < compute_inertia(
        np.arange(len(points)) * 5 // len(points)
    )


def test_segments_are_independent_of_partitioning(spark, small_data, many_partitions):
    june_df = read_input(spark, small_data, "advisor_overall").where(
        col("as_of_date") == JUNE
    )
    assert to_multiset(models.cluster_advisors(june_df)) == to_multiset(
        models.cluster_advisors(june_df.repartition(3))
    )


def test_invalid_features_default_to_zero_and_identical_points_share_a_segment(spark):
    aum_values = [None, -5.0, math.nan, math.inf, 0.0]
    advisors_df = create_input_df(
        spark,
        "advisor_overall",
        [{"contact_id": n, "aum": aum} for n, aum in enumerate(aum_values)],
    )
    assert to_multiset(models.cluster_advisors(advisors_df).drop("contact_id")) == {
        (0.0, 0.0, 0.0, 0.0, 1): 5
    }


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_recommendations_outperform_popularity_baseline(request, spark, data):
    data_dir = request.getfixturevalue(data)
    first_seen_sql = "SELECT contact_id, asset_class, vehicle_wrapper, min(as_of_date) FROM advisor_vehicle GROUP BY ALL"
    holdings = defaultdict(set)
    future_holdings = defaultdict(set)
    recommendations = defaultdict(list)
    for advisor, *segment, first_seen in (
        row
        for row in collect_tuples(run_sql(first_seen_sql, data_dir))
        if None not in row
    ):
        (holdings if first_seen <= JANUARY else future_holdings)[advisor].add(
            tuple(segment)
        )
    for advisor, rank, *segment in sorted(
        collect_tuples(queries.segment_recommendations(spark, data_dir))
    ):
        recommendations[advisor].append(tuple(segment))
        assert rank == len(recommendations[advisor])

    holder_counts = Counter(
        segment for segments in holdings.values() for segment in segments
    )
    popular_segments = sorted(
        holder_counts, key=lambda segment: (-holder_counts[segment], segment)
    )
    baseline = {
        advisor: [s for s in popular_segments if s not in held_segments][:3]
        for advisor, held_segments in holdings.items()
    }

    def count_hits(segments_by_advisor: dict) -> int:
        return sum(
            len(future_holdings[advisor].intersection(recommended))
            for advisor, recommended in segments_by_advisor.items()
        )

    assert {a: len(set(recommendations[a]) - holdings[a]) for a in recommendations} == {
        a: len(c) for a, c in baseline.items()
    }
    assert count_hits(recommendations) > count_hits(baseline)


def test_recommendations_fall_back_on_popularity_and_ignore_future_rows(spark):
    holdings = [
        (1, "a", 1),
        (1, "b", 1),
        (2, "a", 1),
        (3, "c", 1),
        (4, "c", 1),
        (5, "c", 1),
        (2, "d", 9),
    ]
    rows = [
        {"contact_id": c, "asset_class": a, "as_of_date": day(d)}
        for c, a, d in holdings
    ]
    recommendations_df = recommend_segments(
        create_input_df(spark, "advisor_vehicle", rows, vehicle_wrapper="w"), day(1)
    )
    expected = [(1, 1, "c"), (2, 1, "b"), (2, 2, "c"), (3, 1, "a"), (3, 2, "b")]
    assert to_multiset(
        recommendations_df.where("contact_id <= 3").drop("vehicle_wrapper")
    ) == to_multiset(expected)
