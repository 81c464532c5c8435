"""Transformations for order headers and order lines."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermart.functions import ColumnOrName, evaluate_once
from ordermart.functions.money import TOTAL
from ordermart.functions.times import add_days, parse_date, parse_time
from ordermart.operators.numbering import number_lines
from ordermart.operators.relational import distinct_rows, filter_not_null, sum_by
from ordermart.schemas import ITEMS, ORDERS


class Milestone(NamedTuple):
    """A timestamp ``days`` after the ``base`` column. It is null if the optional ``when`` condition isn't met."""

    name: str
    base: str
    days: Column | int
    when: Column | None = None


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order with parsed timestamps and dates. Invalid values become null."""
    parsed = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_time("order_purchase_timestamp").alias("purchased_at"),
        parse_time("order_delivered_carrier_date").alias("carrier_at"),
        parse_date("order_delivered_customer_date").alias("delivery_day"),
        parse_date("order_estimated_delivery_date").alias("estimate_day"),
    )
    return parsed.dropDuplicates(list(ORDERS.key)).withColumn(
        "purchase_day", col("purchased_at").cast("date")
    )


def get_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct orders with a valid purchase timestamp, regardless of status."""
    return filter_not_null(deduplicate_orders(orders), "purchased_at")


def purchase_days(orders: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``purchase_day`` for every purchase. Callers must tolerate duplicates."""
    purchase_day = evaluate_once(parse_date("order_purchase_timestamp"))
    return filter_not_null(
        orders.select("customer_id", purchase_day.alias("purchase_day")), "purchase_day"
    )


def deduplicate_items(items: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per order line, with its key and the given columns."""
    return distinct_rows(items, *ITEMS.key, *columns)


def order_totals(items: DataFrame) -> DataFrame:
    """Sum ``price`` and ``freight_value`` for each order with items, and add their combined ``total_value``."""
    lines = deduplicate_items(items, "price", "freight_value")
    totals = sum_by(lines, ["order_id"], price="price", freight_value="freight_value")
    return totals.withColumn(
        "total_value", (col("price") + col("freight_value")).cast(TOTAL)
    )


def renumber_lines(items: DataFrame) -> DataFrame:
    """Assign a consecutive ``line_no`` within each order, and flag lines whose number changed as ``renumbered``."""
    numbered = number_lines(
        deduplicate_items(items, "product_id"), "order_id", "order_item_id", "line_no"
    )
    line_no = col("line_no")
    return numbered.withColumns(
        {"line_no": line_no.cast("int"), "renumbered": line_no != col("order_item_id")}
    )


def add_milestone_dates(df: DataFrame, milestones: Iterable[Milestone]) -> DataFrame:
    """Add a column for each milestone in order, so that later milestones can reference earlier ones."""
    for name, base_col, days, condition in milestones:
        timestamp = add_days(base_col, days)
        df = df.withColumn(
            name, timestamp if condition is None else F.when(condition, timestamp)
        )
    return df


def order_deadlines(
    orders: DataFrame,
    approval_days: int = 3,
    carrier_days: int = 5,
    delivery_days: int = 7,
    review_days: int = 40,
    answer_days: int = 10,
) -> DataFrame:
    """Compute the deadline for each order milestone from the number of days allowed for it."""
    milestones = [
        Milestone("approve_by", "purchased_at", approval_days),
        Milestone("carrier_by", "approve_by", carrier_days),
        Milestone(
            "deliver_by",
            "carrier_by",
            delivery_days,
            when=col("order_status") == "delivered",
        ),
        Milestone("review_by", "approve_by", review_days),
        Milestone("answer_by", "review_by", answer_days),
    ]
    return add_milestone_dates(get_purchases(orders), milestones).select(
        "order_id", *(step.name for step in milestones)
    )
