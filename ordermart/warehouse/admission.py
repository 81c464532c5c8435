"""Validation rules that determine which feed rows are loaded into the warehouse.

Fact builders apply these rules per row and record a rejection reason. Reports that query the feeds directly
apply the same rules as filters, so they match a loaded warehouse without generating surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from ordermart.functions import any_of, case_when, rows_differ
from ordermart.functions.times import is_bad_time, parse_time
from ordermart.operators.joins import lookup
from ordermart.operators.relational import select_and_rename
from ordermart.schemas import ITEMS, ORDERS, FieldType, Table
from ordermart.warehouse.dimensions import (
    CUSTOMER_COLUMNS,
    SELLER_COLUMNS,
    category_members,
)


def has_invalid_timestamp(feed: Table) -> Column:
    """Return a predicate matching feed rows with an invalid timestamp or a missing required one."""
    time_fields = [field for field in feed.fields if field.kind is FieldType.TIME_TEXT]
    return any_of(
        isnull(parse_time(field.name)) if field.required else is_bad_time(field.name)
        for field in time_fields
    )


def count_matches(
    members: DataFrame, natural_key: str, *extra_cols: str, out: str = "matches"
) -> DataFrame:
    """Count dimension rows per natural key. ``extra_cols`` are only meaningful where the count is 1."""
    return members.groupBy(natural_key).agg(
        count("*").alias(out), *(F.min(name).alias(name) for name in extra_cols)
    )


def match_failure_reason(count_col: str, entity: str) -> Column:
    """Return the rejection reason for a dimension lookup, or null if exactly one member matched."""
    return case_when(
        [
            (isnull(count_col), f"unknown_{entity}"),
            (col(count_col) > 1, f"ambiguous_{entity}"),
        ]
    )


def unambiguous_customers(customers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the customer IDs with exactly one distinct row, plus the dimension columns in ``extra_cols``."""
    return _filter_unambiguous(
        select_and_rename(customers, CUSTOMER_COLUMNS), "customer_id", *extra_cols
    )


def unambiguous_sellers(sellers: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the seller IDs with exactly one distinct row, plus the dimension columns in ``extra_cols``."""
    return _filter_unambiguous(
        select_and_rename(sellers, SELLER_COLUMNS), "seller_id", *extra_cols
    )


def unambiguous_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return the product IDs that would have exactly one dimension row, with their ``category_name``."""
    match_counts = count_matches(
        translated_products(products, translation), "product_id", "category_name"
    )
    return match_counts.filter("matches = 1").drop("matches")


def translated_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return the product ID and category names of each row that the product dimension would contain."""
    product_categories = products.select(
        "product_id", col("product_category_name").alias("category_name")
    )
    return lookup(product_categories, category_members(translation), "category_name")


def orders_with_valid_times(orders: DataFrame) -> DataFrame:
    """Return the order rows that pass timestamp validation, including duplicates."""
    return orders.filter(~has_invalid_timestamp(ORDERS))


def items_with_valid_times(items: DataFrame) -> DataFrame:
    """Return the item rows with a valid shipping limit timestamp, including duplicates."""
    return items.filter(~has_invalid_timestamp(ITEMS))


def join_products_and_sellers(
    lines: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Inner join distinct or aggregated items to the output of ``unambiguous_products`` and ``unambiguous_sellers``."""
    return lookup(lookup(lines, sellers, "seller_id"), products, "product_id")


def _filter_unambiguous(df: DataFrame, natural_key: str, *extra_cols: str) -> DataFrame:
    agg_exprs = [F.min(name).alias(name) for name in extra_cols]
    per_id = df.groupBy(natural_key).agg(
        rows_differ(*df.columns).alias("ambiguous"), *agg_exprs
    )
    return per_id.filter("NOT ambiguous").drop("ambiguous")
