"""The three headline metrics: monthly revenue, top categories and customer retention.

Each can be computed from a loaded warehouse or directly from the feeds, with identical results. Orders
are not filtered by status. Revenue sums payments, while sales sum item prices excluding freight, so the two
are not expected to reconcile.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, year

from ordermart import schemas
from ordermart.functions import ColumnOrName, as_column
from ordermart.functions.money import ratio, total
from ordermart.functions.times import month_start, parse_date, year_month
from ordermart.operators.joins import join_dimensions, join_order_header, lookup
from ordermart.operators.relational import (
    conditional_count,
    distinct_rows,
    sort_by_period,
    sum_by,
    top_k,
)
from ordermart.sources.inputs import Tables
from ordermart.transforms.orders import deduplicate_items
from ordermart.transforms.payments import paid_per_order
from ordermart.warehouse.admission import (
    unambiguous_customers,
    unambiguous_products,
    unambiguous_sellers,
    items_with_valid_times,
    orders_with_valid_times,
)

TOP_CATEGORIES = 10


class HeadlineMetrics(NamedTuple):
    revenue: DataFrame
    """``year``, ``month``, ``total_revenue``: payment totals by order purchase month, sorted chronologically."""
    categories: DataFrame
    """``category_name``, ``total_sales``: the top categories (untranslated names), sorted by sales descending."""
    retention: DataFrame
    """``total_customers`` with an order, ``repeat_customers`` with orders in multiple months, ``retention_rate``."""


def metrics_from_warehouse(tables: Tables, k: int = TOP_CATEGORIES) -> HeadlineMetrics:
    return HeadlineMetrics(
        warehouse_revenue(tables),
        warehouse_categories(tables, k),
        warehouse_retention(tables),
    )


def metrics_from_feeds(feeds: Tables, k: int = TOP_CATEGORIES) -> HeadlineMetrics:
    orders = feeds[schemas.ORDERS]
    customers = feeds[schemas.CUSTOMERS]
    lookup_tables = (
        feeds[schemas.PRODUCTS],
        feeds[schemas.TRANSLATION],
        feeds[schemas.SELLERS],
    )
    return HeadlineMetrics(
        feed_revenue(feeds[schemas.PAYMENTS], orders, customers),
        feed_categories(feeds[schemas.ITEMS], *lookup_tables, k),
        feed_retention(orders, customers),
    )


def warehouse_revenue(tables: Tables) -> DataFrame:
    order_payments = join_order_header(
        tables[schemas.FACT_PAYMENTS], tables[schemas.FACT_ORDERS]
    )
    daily = sum_by(
        order_payments, [col("order_date_key").alias("date_key")], paid="payment_value"
    )
    return _aggregate_revenue(
        join_dimensions(daily, [(tables[schemas.DIM_DATE], "date_key")])
    )


def warehouse_categories(tables: Tables, k: int = TOP_CATEGORIES) -> DataFrame:
    per_product = sum_by(tables[schemas.FACT_ITEMS], ["product_key"], sales="price")
    join_path = [
        (tables[schemas.DIM_PRODUCT], "product_key"),
        (tables[schemas.DIM_CATEGORY], "category_key"),
    ]
    return top_categories(
        sum_by(
            join_dimensions(per_product, join_path),
            ["category_name"],
            total_sales="sales",
        ),
        k,
    )


def warehouse_retention(tables: Tables) -> DataFrame:
    return _aggregate_retention(
        customer_month_counts(tables), repeat_flag("month_count") == 1
    )


def customer_months(tables: Tables) -> DataFrame:
    """Return one row per ``customer_key`` and ``year_month`` with a purchase."""
    orders = tables[schemas.FACT_ORDERS].select(
        "customer_key", col("order_date_key").alias("date_key")
    )
    dated = join_dimensions(orders, [(tables[schemas.DIM_DATE], "date_key")])
    return distinct_rows(
        dated, "customer_key", year_month("full_date").alias("year_month")
    )


def customer_month_counts(tables: Tables) -> DataFrame:
    """Count distinct purchase months as ``month_count`` for each ``customer_key`` with an order."""
    return (
        customer_months(tables)
        .groupBy("customer_key")
        .agg(count("*").alias("month_count"))
    )


def repeat_flag(month_count: ColumnOrName) -> Column:
    """Return 1 if the customer purchased in more than one month, otherwise 0."""
    return when(as_column(month_count) > 1, 1).otherwise(0)


def feed_revenue(
    payments: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    paid = (
        order_months(orders)
        .dropDuplicates(["order_id"])
        .join(paid_per_order(payments), "order_id")
    )
    # Pre-aggregating by month leaves few rows per customer, so the customer join needs no skew handling.
    monthly = sum_by(paid, ["customer_id", "month"], paid="paid").join(
        unambiguous_customers(customers), "customer_id"
    )
    return _aggregate_revenue(
        monthly.select(
            year("month").alias("year"), F.month("month").alias("month"), "paid"
        )
    )


def feed_categories(
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    k: int = TOP_CATEGORIES,
) -> DataFrame:
    # Item rows are shuffled once, for deduplication. The joins run on pre-aggregated data.
    line_items = deduplicate_items(
        items_with_valid_times(items), "product_id", "seller_id", "price"
    )
    seller_sales = lookup(
        sum_by(line_items, ["product_id", "seller_id"], sales="price"),
        unambiguous_sellers(sellers),
        "seller_id",
    )
    product_sales = sum_by(seller_sales, ["product_id"], sales="sales").join(
        unambiguous_products(products, translation), "product_id"
    )
    return top_categories(
        sum_by(product_sales, ["category_name"], total_sales="sales"), k
    )


def feed_retention(
    orders: DataFrame, customers: DataFrame, identities: DataFrame | None = None
) -> DataFrame:
    """Compute retention by account or, if ``identities`` is given, treating each ``identity_id`` as one customer."""
    spans = (
        order_months(orders)
        .groupBy("customer_id")
        .agg(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    spans = spans.join(unambiguous_customers(customers), "customer_id")
    if identities is not None:
        per_identity = spans.join(identities, "customer_id").groupBy("identity_id")
        spans = per_identity.agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    return _aggregate_retention(spans, col("first") < col("last"))


def order_months(orders: DataFrame) -> DataFrame:
    """Return ``order_id``, ``customer_id`` and purchase ``month`` for order rows with valid timestamps."""
    month = month_start(parse_date("order_purchase_timestamp"))
    return orders_with_valid_times(orders).select(
        "order_id", "customer_id", month.alias("month")
    )


def category_sales(line_items: DataFrame) -> DataFrame:
    """Compute ``units`` and ``total_sales`` per category. Expects deduplicated, validated items."""
    return line_items.groupBy("category_name").agg(
        count("*").alias("units"), total("price").alias("total_sales")
    )


def top_categories(sales: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    return top_k(sales, "total_sales", k, tie_break="category_name")


def _aggregate_revenue(payments: DataFrame) -> DataFrame:
    return sort_by_period(
        sum_by(payments, ["year", "month"], total_revenue="paid"), "year", "month"
    )


def _aggregate_retention(customers: DataFrame, is_repeat: Column) -> DataFrame:
    counts = conditional_count(customers, is_repeat).toDF(
        "total_customers", "repeat_customers"
    )
    return counts.withColumn(
        "retention_rate", ratio("repeat_customers", "total_customers")
    )
