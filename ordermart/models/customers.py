"""Customer churn prediction, lifetime value prediction and RFM segmentation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    datediff,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from ordermart.analytics.customers import recency_frequency_monetary
from ordermart.functions.money import total
from ordermart.models import training
from ordermart.sources.scratch import materialize

# All features are ratios or log-scaled, so that a guest account with a third of all orders is not an outlier.
BEHAVIOR_FEATURES = {
    "silence": "silent_days / tenure_days",
    "log_silence": "ln(silent_days + 30)",
    "log_tenure": "ln(tenure_days + 30)",
    "rarity": "1 / orders",
    "root_rarity": "1 / sqrt(orders)",
    "recent_share": "recent_orders / orders",
    "loyal_silence": "(1 - 1 / orders) * ln(silent_days + 30)",
}
SEGMENT_FEATURES = ("recency_z", "frequency_z", "monetary_z")

RECENT_DAYS = 90
# Smoothing strength: at this many orders, a customer's mean order value has the same weight as the global mean.
PRIOR_ORDER_COUNT = 5


@dataclass(frozen=True)
class PredictionWindow:
    """A period of ``days`` starting at ``cutoff``, to be predicted from earlier data."""

    cutoff: date
    days: int

    def preceding(self) -> PredictionWindow:
        """Return the window of equal length ending at the cutoff. Its outcomes are known, so it provides labels."""
        return PredictionWindow(self.cutoff - timedelta(days=self.days), self.days)


def build_customer_features(
    purchases: DataFrame, horizon: PredictionWindow
) -> DataFrame:
    """Compute ``BEHAVIOR_FEATURES`` and horizon outcomes for each customer with a purchase before the cutoff."""
    days_ago = datediff(lit(horizon.cutoff), "purchase_day")
    before_cutoff = days_ago > 0
    in_horizon = days_ago.between(1 - horizon.days, 0)
    history = purchases.groupBy("customer_id").agg(
        count_if(before_cutoff).alias("orders"),
        count_if(days_ago.between(1, RECENT_DAYS)).alias("recent_orders"),
        F.min(when(before_cutoff, days_ago)).alias("silent_days"),
        F.max(days_ago).alias("tenure_days"),
        total(when(before_cutoff, col("paid"))).alias("paid"),
        count_if(in_horizon).alias("later_orders"),
        total(when(in_horizon, col("paid"))).alias("later_paid"),
    )
    return history.filter("orders > 0").withColumns(
        {name: expr(formula) for name, formula in BEHAVIOR_FEATURES.items()}
    )


def train_churn(purchases: DataFrame, horizon: PredictionWindow) -> PipelineModel:
    """Train a churn classifier on the window before the horizon. Churn means no orders during that window."""
    train_df = build_customer_features(purchases, horizon.preceding())
    label = (col("later_orders") == 0).cast("double")
    stages = [
        _build_assembler(BEHAVIOR_FEATURES),
        LogisticRegression(regParam=0.01, maxIter=25),
    ]
    return training.fit(
        stages, train_df.select(*BEHAVIOR_FEATURES, label.alias("label"))
    )


def score_churn(
    model: PipelineModel, purchases: DataFrame, horizon: PredictionWindow
) -> DataFrame:
    """Return each existing customer's ``churn_probability`` and actual ``churned`` label."""
    scored = training.predict(
        model, build_customer_features(purchases, horizon), "churn_probability"
    )
    return scored.select(
        "customer_id", (col("later_orders") == 0).alias("churned"), "churn_probability"
    )


def train_order_rate(purchases: DataFrame, horizon: PredictionWindow) -> PipelineModel:
    """Train a Poisson regression on the window before the horizon to predict future orders per past order."""
    train_df = build_customer_features(purchases, horizon.preceding())
    label = col("later_orders") / col("orders")
    stages = [
        _build_assembler(BEHAVIOR_FEATURES),
        GeneralizedLinearRegression(family="poisson", regParam=0.01),
    ]
    return training.fit(
        stages, train_df.select(*BEHAVIOR_FEATURES, label.alias("label"))
    )


def score_value(
    model: PipelineModel, purchases: DataFrame, horizon: PredictionWindow
) -> DataFrame:
    """Return each existing customer's actual and predicted spend (expected orders times smoothed order value)."""
    features = materialize(build_customer_features(purchases, horizon))
    global_mean = features.agg(
        try_divide(F.sum("paid"), F.sum("orders")).cast("double")
    ).scalar()
    order_value = (col("paid") + PRIOR_ORDER_COUNT * global_mean) / (
        col("orders") + PRIOR_ORDER_COUNT
    )
    predicted_value = col("rate") * col("orders") * greatest(order_value, lit(0.0))
    return training.predict(model, features, "rate").select(
        "customer_id",
        col("later_paid").alias("actual_value"),
        predicted_value.alias("predicted_value"),
    )


def segment_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute z-scores of recency, log frequency and log monetary value for each customer."""
    metrics = (
        col("recency_days").cast("double"),
        log("frequency"),
        log1p(greatest("monetary", lit(0))),
    )
    customers = recency_frequency_monetary(orders, payments)
    # Rounding error can give a constant metric a tiny nonzero standard deviation, so check min < max instead.
    stats = customers.agg(
        *(struct(avg(m), stddev_pop(m), F.min(m) < F.max(m)) for m in metrics)
    ).first()
    z_scores = [
        (metric - mean) / stddev if has_variance else lit(0.0)
        for metric, (mean, stddev, has_variance) in zip(metrics, stats)
    ]
    return customers.select("customer_id", *z_scores).toDF(
        "customer_id", *SEGMENT_FEATURES
    )


def segment_centres(
    features: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return the k-means centroid of each ``segment``. Too few distinct customers yield fewer segments."""
    centroids = []
    if not features.isEmpty():
        points = _build_assembler(SEGMENT_FEATURES).transform(features)
        centroids = (
            KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01)
            .fit(points)
            .clusterCenters()
        )
    sorted_centroids = lit(sorted(centroid.tolist() for centroid in centroids)).cast(
        "array<array<double>>"
    )
    centroids_df = features.sparkSession.range(1, numPartitions=1).select(
        posexplode(sorted_centroids).alias("segment", "centre")
    )
    return centroids_df.select(
        "segment",
        *(get("centre", i).alias(name) for i, name in enumerate(SEGMENT_FEATURES)),
    )


def assign_segments(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each customer to the ``segment`` with the nearest centroid."""

    def build_candidate(segment: int, *centroid: float) -> Column:
        distance = sum(
            (col(name) - value) ** 2 for name, value in zip(SEGMENT_FEATURES, centroid)
        )
        return struct(distance.alias("distance"), lit(segment).alias("segment"))

    candidates = array(*(build_candidate(*row) for row in centroids.collect()))
    nearest = array_min(
        candidates.cast("array<struct<distance: double, segment: int>>")
    )
    return features.withColumn("segment", nearest["segment"])


def _build_assembler(columns: Iterable[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")
