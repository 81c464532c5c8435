"""Lenient lookups for products, customers, sellers and reviews, for analyses that must retain every sale.

If an ID has conflicting rows, the minimum non-null value is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, unhex

from ordermart.operators.relational import filter_not_null


def product_categories(products: DataFrame) -> DataFrame:
    """Return the ``category_name`` of each product that has one."""
    return _min_value_per_key(products, "product_id", "product_category_name").toDF(
        "product_id", "category_name"
    )


def customer_states(customers: DataFrame) -> DataFrame:
    """Return the ``customer_state`` of each ``customer_id`` that has one."""
    return _min_value_per_key(customers, "customer_id", "customer_state")


def customer_unique_ids(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to its ``customer_unique_id``."""
    return _min_value_per_key(customers, "customer_id", "customer_unique_id")


def seller_states(sellers: DataFrame) -> DataFrame:
    """Return the ``seller_state`` of each seller that has one."""
    return _min_value_per_key(sellers, "seller_id", "seller_state")


def scores_per_order(reviews: DataFrame) -> DataFrame:
    """Aggregate distinct reviews scored 1 to 5 into ``review_count``, ``score_sum`` and ``low_count`` per order."""
    text_cols = ("review_comment_title", "review_comment_message")
    # The text columns are only needed for deduplication, so shuffle their SHA-256 digests instead.
    digests = {name: unhex(sha2(name, 256)) for name in text_cols}
    valid_reviews = reviews.filter(col("review_score").between(1, 5)).withColumns(
        digests
    )
    per_order = valid_reviews.distinct().groupBy("order_id")
    return per_order.agg(
        count("*").alias("review_count"),
        F.sum("review_score").alias("score_sum"),
        count_if(col("review_score") <= 2).alias("low_count"),
    )


def _min_value_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    return (
        filter_not_null(df, value_col)
        .groupBy(key_col)
        .agg(F.min(value_col).alias(value_col))
    )
