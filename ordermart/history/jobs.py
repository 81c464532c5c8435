"""Jobs that apply the change logs and seller snapshots in ``source_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from ordermart.analytics.headline import feed_retention
from ordermart.functions.times import day_start
from ordermart.history import customers, identities, orders, sellers
from ordermart.operators.joins import lookup, lookup_key
from ordermart.operators.numbering import add_surrogate_key
from ordermart.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_CUSTOMER_VERSION,
    DIM_SELLER_VERSION,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    SELLER_SNAPSHOTS,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_input, read_inputs
from ordermart.sources.scratch import materialize

# The date the feeds were exported. They already reflect earlier status changes.
EXPORT_DAY = date(2025, 1, 1)


def upsert_customers(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load the customer accounts, then upsert their updates in batches, in the order received."""
    accounts, updates = read_inputs(spark, source_dir, CUSTOMERS, CUSTOMER_UPDATES)
    dimension = customers.CurrentCustomers(Database(spark, target_dir))
    dimension.add_accounts(accounts)
    for batch in customers.batch_by_received_at(updates, num_batches):
        dimension.merge(batch)
    return dimension.read().drop("last_changed_at", "was_placeholder")


def late_arriving_customers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load orders with placeholders for unknown customers, then backfill the placeholders from the change log."""
    order_headers, accounts, updates = read_inputs(
        spark, source_dir, ORDERS, CUSTOMERS, CUSTOMER_UPDATES
    )
    database = Database(spark, target_dir)
    dimension = customers.CurrentCustomers(database)
    dimension.add_accounts(accounts)
    dimension.add_placeholders(order_headers)
    keyed_orders = lookup_key(
        order_headers.distinct(), dimension.read(), "customer_id", "customer_key"
    )
    stored_orders = database.save("keyed_orders", keyed_orders.drop("customer_id"))

    dimension.merge(
        lookup(updates, dimension.placeholders().select("customer_id"), "customer_id")
    )
    order_counts = stored_orders.groupBy("customer_key").agg(
        count("*").alias("order_count")
    )
    late_arrivals = dimension.placeholders().join(order_counts, "customer_key")
    return late_arrivals.select(
        *DIM_CUSTOMER.columns,
        isnull("customer_unique_id").alias("still_unknown"),
        "order_count",
    )


def customer_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with a validity period for each account version."""
    versions = customers.customer_versions(
        *read_inputs(spark, source_dir, CUSTOMERS, CUSTOMER_UPDATES)
    )
    return Database(spark, target_dir).write_table(DIM_CUSTOMER_VERSION, versions)


def seller_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 seller dimension from a series of full snapshots."""
    versions = materialize(
        sellers.seller_versions(read_input(spark, source_dir, SELLER_SNAPSHOTS))
    )
    dimension = Database(spark, target_dir).write_table(
        DIM_SELLER_VERSION, add_surrogate_key(versions, "seller_key")
    )
    return dimension.drop("seller_key")


def revenue_by_state_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's state at the time of purchase."""
    return customers.revenue_by_state(
        *read_inputs(spark, source_dir, ORDERS, PAYMENTS, CUSTOMERS, CUSTOMER_UPDATES)
    )


def merge_order_updates(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    since: date = EXPORT_DAY,
) -> DataFrame:
    """Load the exported orders, merge status changes on or after ``since``, and return each order's merge action."""
    order_headers, updates = read_inputs(spark, source_dir, ORDERS, ORDER_UPDATES)
    table = orders.CurrentOrders(Database(spark, target_dir))
    table.add_export(order_headers)
    before_merge = table.read()
    table.merge(updates.filter(col("changed_at") >= day_start(since)))
    return orders.merge_actions(before_merge, table.read())


def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by shared person IDs."""
    return identities.resolve_identities(
        *read_inputs(spark, source_dir, CUSTOMERS, CUSTOMER_UPDATES)
    )


def retention_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute retention per person, counting anyone who returns under another account as a repeat customer."""
    identity_map = resolve_customer_identities(spark, source_dir)
    return feed_retention(
        *read_inputs(spark, source_dir, ORDERS, CUSTOMERS), identity_map
    )
