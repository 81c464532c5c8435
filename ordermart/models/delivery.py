"""Predict at purchase time whether an order will arrive after its estimated delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    datediff,
    dayname,
    get,
    greatest,
    lit,
    log1p,
    monthname,
    signum,
    struct,
    transform,
)

from ordermart.analytics.fulfilment import is_late_delivery
from ordermart.functions.money import coalesce_zero
from ordermart.functions.text import clean_state
from ordermart.models import training
from ordermart.operators.joins import lookup
from ordermart.operators.relational import distinct_rows, filter_not_null
from ordermart.transforms.orders import get_purchases
from ordermart.transforms.parties import customer_states, seller_states

# Counts and durations are log-scaled so that outliers, such as a huge order or a mistyped year, can't skew the model.
NUMERIC_FEATURES = ["log_promised_days", "log_sellers", "local_share"]


def build_delivery_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build purchase-time features and ``was_late`` for orders with valid purchase, delivery and estimated dates.

    The features are ``NUMERIC_FEATURES`` plus the categorical ``traits``: month, weekday, customer state and the states
    of all the order's sellers. An unknown state is treated as its own category.
    """
    delivered = filter_not_null(get_purchases(orders), "delivery_day", "estimate_day")
    delivered = delivered.join(
        _count_sellers_by_state(items, sellers), "order_id", "left"
    )
    delivered = lookup(delivered, customer_states(customers), "customer_id", "left")

    destination = clean_state("customer_state")
    promised_days = datediff("estimate_day", "purchase_day")
    origins = coalesce("origins", array())
    local_sellers = get(
        F.filter(origins, lambda origin: origin["state"] == destination), 0
    )["sellers"]
    order_features = array(
        monthname("purchase_day"),
        dayname("purchase_day"),
        _categorical_feature("to", destination),
    )
    return delivered.select(
        "order_id",
        "purchase_day",
        "delivery_day",
        is_late_delivery().alias("was_late"),
        (signum(promised_days) * log1p(F.abs(promised_days))).alias(
            "log_promised_days"
        ),
        log1p(coalesce_zero("sellers")).alias("log_sellers"),
        coalesce_zero(local_sellers / col("sellers")).alias("local_share"),
        concat(
            order_features,
            transform(
                origins, lambda origin: _categorical_feature("from", origin["state"])
            ),
        ).alias("traits"),
    )


def train_late_delivery(features: DataFrame, cutoff: date) -> PipelineModel:
    """Train a late-delivery classifier on orders that were both purchased and delivered before the cutoff."""
    train_df = features.filter(greatest("purchase_day", "delivery_day") < cutoff)
    stages = [
        HashingTF(inputCol="traits", outputCol="hashed_traits", numFeatures=4096),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "hashed_traits"], outputCol="features"
        ),
        LogisticRegression(regParam=0.002, maxIter=25),
    ]
    return training.fit(
        stages,
        train_df.select(
            *NUMERIC_FEATURES, "traits", col("was_late").cast("double").alias("label")
        ),
    )


def score_late_delivery(
    model: PipelineModel, features: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``late_probability`` and actual outcome of each order purchased on or after the cutoff."""
    scored = training.predict(
        model, features.filter(col("purchase_day") >= cutoff), "late_probability"
    )
    return scored.select("order_id", "was_late", "late_probability")


def _count_sellers_by_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Count each order's sellers, in total (``sellers``) and by two-letter state (``origins``)."""
    order_sellers = lookup(
        distinct_rows(items, "order_id", "seller_id"),
        seller_states(sellers),
        "seller_id",
        "left",
    )
    state_counts = order_sellers.groupBy(
        "order_id", clean_state("seller_state").alias("state")
    ).agg(count("*").alias("sellers"))
    origins = collect_list(struct("state", "sellers")).alias("origins")
    return state_counts.groupBy("order_id").agg(
        F.sum("sellers").alias("sellers"), origins
    )


def _categorical_feature(prefix: str, state: Column) -> Column:
    return concat_ws(" ", lit(prefix), state)
