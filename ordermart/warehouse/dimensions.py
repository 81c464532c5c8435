"""Builders for the seven dimension tables.

Members are matched exactly on all columns, so an ID with two different rows gets two surrogate keys. Given
the ``stored`` dimension, a builder returns only new rows, with keys continuing from the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ordermart import schemas
from ordermart.functions.times import SUNDAY, date_key, date_parts, day_of_week
from ordermart.operators.joins import lookup_key
from ordermart.operators.numbering import add_surrogate_key
from ordermart.operators.relational import select_and_rename, distinct_rows
from ordermart.operators.sieves import bloom_prefilter
from ordermart.operators.timeline import union_dates
from ordermart.sources.scratch import materialize

# Mappings from feed column names to warehouse column names.
CUSTOMER_COLUMNS = dict(zip(schemas.CUSTOMERS.columns, schemas.DIM_CUSTOMER.attributes))
SELLER_COLUMNS = dict(zip(schemas.SELLERS.columns, schemas.DIM_SELLER.attributes))
CATEGORY_COLUMNS = dict(
    zip(schemas.TRANSLATION.columns, schemas.DIM_CATEGORY.attributes)
)
PRODUCT_COLUMNS = {
    "product_id": "product_id",
    **{name: name.removeprefix("product_") for name in schemas.PRODUCTS.attributes},
}


def customer_members(customers: DataFrame) -> DataFrame:
    return select_and_rename(customers, CUSTOMER_COLUMNS).distinct()


def seller_members(sellers: DataFrame) -> DataFrame:
    return select_and_rename(sellers, SELLER_COLUMNS).distinct()


def category_members(translation: DataFrame) -> DataFrame:
    return select_and_rename(translation, CATEGORY_COLUMNS).distinct()


def dim_customer(customers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the customer dimension from the distinct customer rows."""
    return _assign_surrogate_keys(customer_members(customers), "customer_key", stored)


def dim_seller(sellers: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the seller dimension from the distinct seller rows."""
    return _assign_surrogate_keys(seller_members(sellers), "seller_key", stored)


def dim_category(translation: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the category dimension from distinct (original, English) name pairs, including unused categories."""
    return _assign_surrogate_keys(category_members(translation), "category_key", stored)


def dim_payment_type(payments: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the payment type dimension from the distinct types in the feed."""
    return _build_value_dimension(payments, "payment_type", "payment_type_key", stored)


def dim_review_score(reviews: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Build the score dimension from all observed scores, even those out of range. A key may differ from its score."""
    return _build_value_dimension(reviews, "review_score", "review_score_key", stored)


def dim_product(
    products: DataFrame, categories: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Build the product dimension, with one row per product row and category row matched by name.

    Duplicate product rows are preserved. Products without a translated category are dropped.
    """
    joined = lookup_key(
        select_and_rename(products, PRODUCT_COLUMNS),
        categories,
        "category_name",
        "category_key",
    )
    attributes = schemas.DIM_PRODUCT.attributes
    members = joined.select(attributes)
    if stored is not None:
        members = members.exceptAll(
            bloom_prefilter(stored, products, ["product_id"]).select(attributes)
        )
    member_counts = members.groupBy(attributes).agg(count("*").alias("copies"))
    return add_surrogate_key(
        member_counts,
        "product_key",
        after=max_surrogate_key(stored, "product_key"),
        copies="copies",
    )


def dim_date(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    stored: DataFrame | None = None,
    first_day: int = SUNDAY,
) -> DataFrame:
    """Build a sparse date dimension with one row per date found in a valid timestamp, even on rejected rows."""
    dates = union_dates(
        [
            (orders, schemas.ORDERS.times),
            (items, schemas.ITEMS.times),
            (reviews, schemas.REVIEWS.times),
        ]
    )
    if stored is not None:
        dates = dates.join(stored, "full_date", "left_anti")
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        *date_parts("full_date"),
        day_of_week("full_date", first_day).alias("day_of_week"),
    )


def max_surrogate_key(dimension: DataFrame | None, key_col: str) -> int:
    """Return the highest assigned surrogate key, or 0 if there is none."""
    return 0 if dimension is None else dimension.agg(F.max(key_col)).first()[0] or 0


def _build_value_dimension(
    df: DataFrame, value_col: str, key_col: str, stored: DataFrame | None
) -> DataFrame:
    values = distinct_rows(df, value_col)
    # Comparing with the stored values takes two passes, so materialize to avoid scanning the feed twice.
    return _assign_surrogate_keys(
        values if stored is None else materialize(values), key_col, stored
    )


def _assign_surrogate_keys(
    members: DataFrame, key_col: str, stored: DataFrame | None
) -> DataFrame:
    if stored is not None:
        natural_keys = distinct_rows(members, members.columns[0])
        candidate_matches = bloom_prefilter(stored, natural_keys, natural_keys.columns)
        members = members.subtract(candidate_matches.select(members.columns))
    return add_surrogate_key(members, key_col, after=max_surrogate_key(stored, key_col))
