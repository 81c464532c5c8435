"""Jobs that transform orders, order lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import ITEMS, ORDERS, PAYMENTS
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_input, read_inputs
from ordermart.transforms import orders, payments


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the price and freight of each order."""
    return orders.order_totals(read_input(spark, source_dir, ITEMS))


def number_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renumber each order's lines consecutively."""
    return orders.renumber_lines(read_input(spark, source_dir, ITEMS))


def order_milestone_deadlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each order's deadlines for approval, carrier handoff, delivery, review and review response."""
    return orders.order_deadlines(read_input(spark, source_dir, ORDERS))


def split_payments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split payments into one row per installment, and quarantine payments with no installments."""
    raw_payments = read_input(spark, source_dir, PAYMENTS)
    Database(spark, target_dir).save(
        "unsplit_payments", payments.find_unsplittable_payments(raw_payments)
    )
    return payments.installments(raw_payments)


def allocate_payments_to_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's payments across its lines, to attribute revenue to products and sellers."""
    return payments.allocate_to_items(*read_inputs(spark, source_dir, ITEMS, PAYMENTS))
