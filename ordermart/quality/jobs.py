"""Jobs that check, profile and cleanse the feeds in ``source_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.quality import checks, cleansing, profiles
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    LANDING_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_feeds, read_input, read_inputs


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the fact keys that repeated rows or ambiguous dimension members would duplicate."""
    return checks.find_duplicate_fact_keys(read_feeds(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the IDs and category names with no matching row in their parent feed."""
    return checks.find_orphan_keys(read_feeds(spark, source_dir))


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each column's missing required values, overlong strings and invalid timestamps."""
    return checks.find_column_violations(read_feeds(spark, source_dir))


def check_order_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the orders whose timestamps are out of sequence or inconsistent with their status."""
    return checks.find_milestone_conflicts(read_input(spark, source_dir, ORDERS))


def reconcile_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the orders whose paid and billed amounts don't match."""
    return checks.find_unbalanced_orders(
        *read_inputs(spark, source_dir, ITEMS, PAYMENTS)
    )


def check_item_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the items whose price is non-positive or at least 20 times their product's median price."""
    return checks.find_price_outliers(read_input(spark, source_dir, ITEMS))


def check_resent_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the landing files that duplicate another file under a different name."""
    return checks.find_duplicate_files(read_input(spark, source_dir, LANDING_LINES))


def approx_feed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every feed column with its null count, range and approximate distinct count."""
    return profiles.column_profile(read_feeds(spark, source_dir))


def clean_customer_places(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Save the customers with standardised addresses, imputing missing values from rows with the same zip prefix."""
    cleaned = cleansing.clean_customers(read_input(spark, source_dir, CUSTOMERS))
    return (
        Database(spark, target_dir)
        .save("clean_customers", cleaned)
        .drop("customer_unique_id")
    )


def match_city_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a more common spelling for each city name that is likely misspelled."""
    return cleansing.suggest_city_corrections(read_input(spark, source_dir, CUSTOMERS))


def repair_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the order timestamps, repairing values that are in day-first format or include a comment."""
    return cleansing.repair_order_timestamps(read_input(spark, source_dir, ORDERS))


def impute_product_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing product weights and sizes with the category median."""
    return cleansing.build_imputed_products(read_input(spark, source_dir, PRODUCTS))


def default_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a fallback translation feed, so that products aren't dropped when a shop doesn't provide one."""
    return cleansing.default_translation(read_input(spark, source_dir, PRODUCTS))
