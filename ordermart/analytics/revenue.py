"""Revenue over time, computed from all distinct orders with a valid purchase timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date, hour, lag, unix_date, year

from ordermart.functions.money import (
    TOTAL,
    divide_half_away,
    from_cents,
    ratio,
    to_cents,
    total,
)
from ordermart.functions.times import MONDAY, day_of_week, month_start
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.timeline import fill_gaps
from ordermart.transforms.orders import get_purchases
from ordermart.transforms.payments import deduplicate_payments, purchases_with_payments

TRAILING_DAYS = 28
# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
YEAR_EARLIER_DAYS = 364


def order_values_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the count and the total, mean and exact median value of paid orders per month."""
    values = purchases_with_payments(orders, payments).select(
        month_start("purchase_day").alias("month"), "paid"
    )
    ranked = rank_values(values, ["month"], "paid", F.sum("paid").alias("revenue"))
    order_count = F.sum("value_count")
    revenue = total("revenue")
    return ranked.groupBy("month").agg(
        order_count.alias("order_count"),
        revenue.alias("revenue"),
        from_cents(divide_half_away(to_cents(revenue), order_count)).alias(
            "average_value"
        ),
        quantile("paid", 50).alias("median_value"),
    )


def daily_trend(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute daily order counts and revenue, rolling and year-to-date totals, and year-over-year growth.

    The window functions process one row per calendar day, regardless of order volume.
    """
    per_day = purchases_with_payments(orders, payments).groupBy(
        unix_date("purchase_day").alias("day_number")
    )
    daily = fill_gaps(
        per_day.agg(count("*").alias("order_count"), total("paid").alias("revenue")),
        "day_number",
    )
    day = date_from_unix_date("day_number")
    window = Window.orderBy("day_number")
    totals = daily.withColumns(
        {
            "revenue_28d": F.sum("revenue")
            .over(window.rowsBetween(1 - TRAILING_DAYS, 0))
            .cast(TOTAL),
            "revenue_ytd": F.sum("revenue")
            .over(window.partitionBy(year(day)))
            .cast(TOTAL),
        }
    )
    growth = (
        ratio("revenue_28d", lag("revenue_28d", YEAR_EARLIER_DAYS).over(window)) - 1
    )
    return totals.select(day.alias("day"), "*", growth.alias("growth")).drop(
        "day_number"
    )


def demand_by_weekday_and_hour(
    orders: DataFrame, payments: DataFrame, first_day: int = MONDAY
) -> DataFrame:
    """Compute order count, revenue and order share by weekday and hour, omitting hours with no orders."""
    per_hour = purchases_with_payments(orders, payments).groupBy(
        day_of_week("purchase_day", first_day).alias("day_of_week"),
        hour("purchased_at").alias("hour"),
    )
    demand = per_hour.agg(
        count("*").alias("order_count"), total("paid").alias("revenue")
    )
    return demand.withColumn(
        "order_share",
        ratio("order_count", F.sum("order_count").over(Window.partitionBy())),
    )


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate payment and order counts, revenue and mean installments by month and payment type."""
    per_order = deduplicate_payments(payments).groupBy("order_id", "payment_type")
    order_payments = per_order.agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("payment_installments").alias("installments"),
    )
    order_months = get_purchases(orders).select(
        "order_id", month_start("purchase_day").alias("month")
    )
    per_type = order_payments.join(order_months, "order_id").groupBy(
        "month", "payment_type"
    )
    return per_type.agg(
        F.sum("payments").alias("payment_count"),
        count("*").alias("order_count"),
        total("paid").alias("revenue"),
        ratio(
            F.sum("paid"), F.sum(F.sum("paid")).over(Window.partitionBy("month"))
        ).alias("revenue_share"),
        ratio(F.sum("installments"), F.sum("payments")).alias("mean_installments"),
    )
