"""Streaming jobs that process the files available in ``source_dir`` and return the resulting table.

Rerunning a job with the same ``target_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.relational import union_all
from ordermart.plans.resumable_load import load_resumably
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    LANDING_LINES,
    LANDING_PARENT_LINES,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    TRANSLATION,
    Table,
)
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_feeds, read_input, read_inputs, stream_input
from ordermart.streaming.headline import (
    StreamingTopCategories,
    StreamingRetention,
    StreamingRevenue,
)
from ordermart.streaming.order_log import (
    HourlyStatusCounts,
    StreamingOrderStatus,
    OverdueShipments,
)
from ordermart.streaming.payments import PaymentIngestion
from ordermart.streaming.runtime import await_streams
from ordermart.streaming.warehouse import StreamingWarehouse


def stream_landing_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered payment exactly once, and return totals by payment type."""
    pipeline = PaymentIngestion(Database(spark, target_dir))
    await_streams(*pipeline.start(stream_input(spark, source_dir, LANDING_LINES)))
    return pipeline.totals()


def stream_monthly_revenue(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update monthly revenue from orders and payments, regardless of which arrives first."""
    pipeline = StreamingRevenue(Database(spark, target_dir))
    orders, payments = (
        stream_input(spark, source_dir, feed) for feed in (ORDERS, PAYMENTS)
    )
    await_streams(
        pipeline.start(orders, payments, read_input(spark, source_dir, CUSTOMERS))
    )
    return pipeline.read()


def stream_top_categories(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update the ten best-selling categories from incoming items."""
    pipeline = StreamingTopCategories(Database(spark, target_dir))
    lookups = read_inputs(spark, source_dir, PRODUCTS, TRANSLATION, SELLERS)
    await_streams(pipeline.start(stream_input(spark, source_dir, ITEMS), *lookups))
    return pipeline.read()


def stream_retention(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update each cohort's retention rate from incoming orders."""
    pipeline = StreamingRetention(Database(spark, target_dir))
    await_streams(pipeline.start(stream_input(spark, source_dir, ORDERS)))
    return pipeline.read()


def stream_order_status(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update each order's status and milestones from out-of-order status events."""
    pipeline = StreamingOrderStatus(Database(spark, target_dir))
    await_streams(pipeline.start(stream_input(spark, source_dir, ORDER_UPDATES)))
    return pipeline.read()


def stream_hourly_status_counts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count status changes per hour, with a separate count for those over a day late."""
    pipeline = HourlyStatusCounts(Database(spark, target_dir))
    await_streams(pipeline.start(stream_input(spark, source_dir, ORDER_UPDATES)))
    return pipeline.read()


def stream_overdue_shipments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Raise and withdraw alerts for orders not shipped within five days of their invoice."""
    pipeline = OverdueShipments(Database(spark, target_dir))
    await_streams(pipeline.start(stream_input(spark, source_dir, ORDER_UPDATES)))
    return pipeline.read()


def stream_warehouse_load(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the exported feeds once, then incrementally append delivered CSV lines to the star schema."""
    return _load_and_stream(spark, source_dir, target_dir, LANDING_LINES)


def stream_late_parents(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the warehouse with late-arriving customers, sellers and products, releasing rows that depend on them."""
    return _load_and_stream(
        spark, source_dir, target_dir, LANDING_LINES, LANDING_PARENT_LINES
    )


def _load_and_stream(
    spark: SparkSession, source_dir: str, target_dir: str | None, *landing_tables: Table
) -> DataFrame:
    warehouse = Database(spark, target_dir)
    load_resumably(read_feeds(spark, source_dir), warehouse, load_id="initial")
    pipeline = StreamingWarehouse(warehouse)
    await_streams(
        pipeline.start(
            union_all(
                stream_input(spark, source_dir, table) for table in landing_tables
            )
        )
    )
    return pipeline.totals()
