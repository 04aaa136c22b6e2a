"""Behavioral scoring and clustering models for advisors, as alternatives to rank quintiles."""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    exp,
    last_day,
    lit,
    pmod,
    stddev_pop,
    when,
    xxhash64,
)

from fundstrata.functions.numbers import safe_log1p
from fundstrata.functions.parsing import parse_mixed_date
from fundstrata.operators.quality import drop_null_keys
from fundstrata.session import materialize, materialize_measured, run_concurrently

HOLDING_KEY = ["contact_id", "asset_class", "vehicle_wrapper"]

# Maps each log-transformed behavioral feature to its source column in the vendor data.
SEGMENT_FEATURES = {
    "log_aum": "aum",
    "log_sales": "sales_12mo",
    "log_frequency": "sales_frequency",
    "log_reds": "reds_12mo",
}

# Distributed floating-point sums vary slightly between runs, so fitted values are rounded for reproducibility.
_SIGNIFICANT_DIGITS = 6
_SEED = 17
_POINTS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")


def _fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability as a column expression over the features."""
    vector = array_to_vector(array(*features))
    train_df = df.select(
        vector.alias("features"), col(label_col).cast("double").alias("label")
    )
    if train_df.isEmpty():
        return lit(0.5)
    model = LogisticRegression(regParam=0.003, tol=1e-4).fit(train_df)
    terms = (
        feature * _round_significant(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(_round_significant(model.intercept)))))


def _trading_features(frequency_col: str, volume_col: str) -> list[Column]:
    """Return log-scaled trade frequency, volume and AUM, plus squared log frequency to capture nonlinearity."""
    return [
        safe_log1p(frequency_col),
        F.pow(safe_log1p(frequency_col), 2),
        safe_log1p(volume_col),
        safe_log1p("aum"),
    ]


def predict_purchase_propensity(overall: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each advisor's ``propensity`` to buy in the month after ``as_of``, with the ``bought`` label.

    The model is trained on all pairs of consecutive months up to ``as_of``. Later rows are only used for
    ``bought``, which is null until the advisor's data for the next month is available.
    """
    advisor_months = (
        drop_null_keys(overall, ["contact_id", "as_of_date"])
        .groupBy("contact_id", "as_of_date")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("sales_frequency", "sales_12mo", "aum")
            ),
            F.max(parse_mixed_date("last_purchase")).alias("last_purchase"),
        )
    )
    outcomes = advisor_months.select(
        "contact_id", col("as_of_date").alias("outcome_date"), "last_purchase"
    )
    bought = coalesce(col("last_purchase") > col("as_of_date"), lit(False))
    samples = materialize(
        advisor_months.filter(col("as_of_date") <= as_of)
        .drop("last_purchase")
        .withColumn("outcome_date", last_day(add_months("as_of_date", 1)))
        .join(
            outcomes.withColumn("known", lit(True)),
            ["contact_id", "outcome_date"],
            "left",
        )
        .withColumn("bought", when(col("known"), bought))
    )
    train_df = samples.filter(col("known") & (col("outcome_date") <= as_of))
    probability = _fit_logistic_regression(
        train_df, _trading_features("sales_frequency", "sales_12mo"), "bought"
    )
    return samples.filter(col("as_of_date") == as_of).select(
        "contact_id", probability.alias("propensity"), "bought"
    )


def predict_redemption_risk(
    vehicle: DataFrame, as_of: dt.date, outcome_date: dt.date, num_folds: int = 3
) -> DataFrame:
    """Return each holding's redemption ``risk`` for the quarter ending ``outcome_date``, with the ``redeemed`` label.

    Predictions are out-of-fold: advisors are hashed into folds, each scored by a model trained on the others.
    """
    is_baseline = col("as_of_date") == as_of
    is_outcome = col("as_of_date") == outcome_date
    holdings = materialize(
        drop_null_keys(vehicle, HOLDING_KEY)
        .filter(is_baseline | is_outcome)
        .groupBy(*HOLDING_KEY)
        .agg(
            *(
                F.max(when(is_baseline, col(name))).alias(name)
                for name in ("reds_frequency", "reds_12mo", "aum")
            ),
            bool_or(is_outcome & col("reds_rank_90day").isNotNull()).alias("redeemed"),
            (bool_or(is_baseline) & bool_or(is_outcome)).alias("held_throughout"),
        )
        .filter("held_throughout")
    )
    fold = pmod(xxhash64("contact_id"), lit(num_folds))
    features = _trading_features("reds_frequency", "reds_12mo")

    def score_fold(fold_id: int) -> Column:
        return when(
            fold == fold_id,
            _fit_logistic_regression(
                holdings.filter(fold != fold_id), features, "redeemed"
            ),
        )

    risk = coalesce(
        *run_concurrently(vehicle.sparkSession, score_fold, range(num_folds))
    )
    return holdings.select(*HOLDING_KEY, risk.alias("risk"), "redeemed")


def cluster_advisors(advisors: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster one month's advisors with k-means on standardized, log-scaled AUM, sales and trading features."""
    features = [
        F.max(safe_log1p(source_col)).alias(name)
        for name, source_col in SEGMENT_FEATURES.items()
    ]
    features_df, stats = materialize_measured(
        drop_null_keys(advisors, ["contact_id"]).groupBy("contact_id").agg(*features),
        points=count("*"),
        **{f"{name}_mean": avg(name) for name in SEGMENT_FEATURES},
        **{f"{name}_spread": stddev_pop(name) for name in SEGMENT_FEATURES},
    )
    if not stats["points"]:
        return features_df.withColumn("segment", lit(1))
    scaled_features = [
        (col(name) - _round_significant(stats[f"{name}_mean"]))
        / (_round_significant(stats[f"{name}_spread"]) or 1.0)
        for name in SEGMENT_FEATURES
    ]
    features_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Even with a fixed seed, initialization depends on partitioning and row order, so derive both from the data alone.
    num_partitions = max(stats["points"] // _POINTS_PER_PARTITION, _MIN_PARTITIONS)
    train_df = features_df.repartition(
        num_partitions, "contact_id"
    ).sortWithinPartitions("contact_id")
    model = KMeans(k=num_clusters, seed=_SEED, maxIter=100, tol=1e-3).fit(train_df)
    segment = (col("prediction") + 1).alias("segment")
    return model.transform(features_df).select("contact_id", *SEGMENT_FEATURES, segment)
