"""Denormalised tables that dashboards can query without joins or deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    substring,
    when,
)

from ordermart.functions.money import coalesce_zero, total
from ordermart.functions.times import parse_date, parse_time
from ordermart.operators.joins import lookup
from ordermart.operators.relational import filter_not_null
from ordermart.session import estimate_partitions
from ordermart.transforms.orders import deduplicate_items
from ordermart.transforms.payments import deduplicate_payments
from ordermart.warehouse.admission import (
    unambiguous_customers,
    unambiguous_products,
    unambiguous_sellers,
    items_with_valid_times,
    orders_with_valid_times,
    join_products_and_sellers,
)

# The bit set in a cube row's ``level`` (its grouping ID) when the dimension is rolled up.
CUBE_LEVELS = {"quarter": 4, "category_name": 2, "seller_state": 1}


def wide_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Build one row per valid order with its customer, item and payment summaries, and latest review.

    Each child table is first aggregated to one row per order, so the joins cause no fan-out or extra shuffle.
    """
    purchase_day = parse_date("order_purchase_timestamp")
    delivery_days = datediff(parse_date("order_delivered_customer_date"), purchase_day)
    dated = orders_with_valid_times(orders).withColumns(
        {"purchase_day": purchase_day, "delivery_days": delivery_days}
    )
    valid_customers = unambiguous_customers(customers, "customer_unique_id", "state")
    wide = dated.dropDuplicates(["order_id"])
    for summary in (
        _item_summary(items),
        _payment_summary(payments),
        _latest_review(reviews),
    ):
        wide = wide.join(summary, "order_id", "left")
    measures = [
        coalesce_zero(name).alias(name)
        for name in ("item_count", "seller_count", "sales", "freight", "paid")
    ]
    header_cols = [
        "order_id",
        "order_status",
        "purchase_day",
        "customer_unique_id",
        "state",
    ]
    wide = lookup(wide, valid_customers, "customer_id")
    return wide.select(
        *header_cols, *measures, "main_payment_type", "review_score", "delivery_days"
    )


def sales_cube(
    items: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate valid items over all grouping sets of shipping quarter, category and seller state.

    ``cube`` with an exact distinct count would shuffle every item eight times. Instead, each order's cells
    (bounded by the size of the cube) are co-located once and rolled up within the partition. This expands
    the shuffled data eightfold, so the partition count is derived from the item count.
    """
    sellers = unambiguous_sellers(sellers, "state").withColumnRenamed(
        "state", "seller_state"
    )
    year = substring("shipping_limit_date", 1, 4)
    quarter = concat(year, lit("-Q"), F.quarter(parse_date("shipping_limit_date")))
    columns = (
        "product_id",
        "seller_id",
        quarter.alias("quarter"),
        "price",
        "freight_value",
    )
    line_items = join_products_and_sellers(
        deduplicate_items(items_with_valid_times(items), *columns),
        unambiguous_products(products, translation),
        sellers,
    )
    cells = line_items.groupBy("order_id", *CUBE_LEVELS).agg(
        count("*").alias("units"),
        F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"),
    )
    num_partitions = estimate_partitions(
        items.sparkSession, 2 ** len(CUBE_LEVELS) * items.count()
    )
    exploded = cells.repartition(num_partitions, "order_id").withColumn(
        "level", explode(sequence(lit(0), lit(7)))
    )
    dims = [
        when(col("level").bitwiseAND(bit) == 0, col(name)).alias(name)
        for name, bit in CUBE_LEVELS.items()
    ]
    units, *amounts = (
        F.sum("units").alias("units"),
        total("sales").alias("sales"),
        total("freight").alias("freight"),
    )
    per_order = exploded.groupBy("order_id", "level", *dims).agg(units, *amounts)
    return per_order.groupBy("level", *CUBE_LEVELS).agg(
        units, count("*").alias("order_count"), *amounts
    )


def _item_summary(items: DataFrame) -> DataFrame:
    per_order = deduplicate_items(items, "seller_id", "price", "freight_value").groupBy(
        "order_id"
    )
    return per_order.agg(
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("sales"),
        F.sum("freight_value").alias("freight"),
    )


def _payment_summary(payments: DataFrame) -> DataFrame:
    largest_then_earliest = struct(
        "payment_value", -col("payment_sequential").cast("long")
    )
    main_type = max_by("payment_type", largest_then_earliest).alias("main_payment_type")
    return (
        deduplicate_payments(payments)
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"), main_type)
    )


def _latest_review(reviews: DataFrame) -> DataFrame:
    dated = filter_not_null(
        reviews.withColumn("created_at", parse_time("review_creation_date")),
        "created_at",
    )
    latest_then_lowest = struct("created_at", -col("review_score").cast("long"))
    return dated.groupBy("order_id").agg(
        max_by("review_score", latest_then_lowest).alias("review_score")
    )
