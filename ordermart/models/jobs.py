"""Jobs that train on data before a cutoff, save the result in ``target_dir``, and score the period that follows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.models import (
    customers,
    delivery,
    forecast,
    recommendations,
    reviews,
    training,
)
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_input, read_inputs
from ordermart.sources.scratch import materialize
from ordermart.transforms.payments import purchases_with_payments

# By default, the models are backtested on the second half of 2024 and the forecast on October 2024.
CUTOFF = date(2024, 7, 1)
HORIZON_DAYS = 184
FORECAST_CUTOFF = date(2024, 10, 1)


def churn_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = CUTOFF,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the ``days`` starting at the cutoff."""
    purchases = purchases_with_payments(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )
    horizon = customers.PredictionWindow(cutoff, days)
    model = training.save_and_reload_model(
        customers.train_churn(purchases, horizon),
        Database(spark, target_dir),
        "churn_model",
    )
    return customers.score_churn(model, purchases, horizon)


def lifetime_value_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = CUTOFF,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Predict each customer's spend in the ``days`` starting at the cutoff."""
    purchases = purchases_with_payments(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )
    horizon = customers.PredictionWindow(cutoff, days)
    model = training.save_and_reload_model(
        customers.train_order_rate(purchases, horizon),
        Database(spark, target_dir),
        "order_rate_model",
    )
    return customers.score_value(model, purchases, horizon)


def customer_segments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    features = customers.segment_features(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS)
    )
    centroids = Database(spark, target_dir).save(
        "segment_centres", customers.segment_centres(features)
    )
    return customers.assign_segments(features, centroids)


def late_delivery_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each order's probability of late delivery from features available at purchase time."""
    inputs = read_inputs(spark, source_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS)
    features = materialize(delivery.build_delivery_features(*inputs))
    model = training.save_and_reload_model(
        delivery.train_late_delivery(features, cutoff),
        Database(spark, target_dir),
        "lateness_model",
    )
    return delivery.score_late_delivery(model, features, cutoff)


def unhappy_review_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each review's probability of having a score of 1 or 2, using only its text."""
    reviews_df = read_input(spark, source_dir, REVIEWS)
    model = training.save_and_reload_model(
        reviews.train_review_sentiment(reviews_df, cutoff),
        Database(spark, target_dir),
        "unhappy_review_model",
    )
    return reviews.score_review_sentiment(model, reviews_df, cutoff)


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Save ten recommendations per customer: products that similar customers bought and they have not."""
    history = recommendations.purchase_history(
        *read_inputs(spark, source_dir, ORDERS, ITEMS), cutoff
    )
    return Database(spark, target_dir).save(
        "recommendations", recommendations.recommend(history)
    )


def category_sales_forecast(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Save each category's forecast and actual sales for the 28 days starting at the cutoff."""
    daily_sales = materialize(
        forecast.daily_category_sales(
            *read_inputs(spark, source_dir, ITEMS, ORDERS, PRODUCTS)
        )
    )
    return Database(spark, target_dir).save(
        "category_sales_forecast", forecast.forecast_sales(daily_sales, cutoff)
    )
