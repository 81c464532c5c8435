"""Order fulfilment analytics: carrier handover, delivery performance and review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    greatest,
    isnotnull,
    lit,
    stack,
    unix_date,
    when,
)

from ordermart.functions.money import TOTAL, decimal_ratio, coalesce_zero, ratio, total
from ordermart.functions.times import parse_time
from ordermart.operators.joins import (
    join_order_header,
    lookup,
    lookup_date,
    lookup_optional_date,
)
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.relational import (
    select_and_rename,
    distinct_rows,
    filter_not_null,
    sum_by,
)
from ordermart.operators.timeline import fill_gaps
from ordermart.transforms.orders import (
    deduplicate_items,
    deduplicate_orders,
    get_purchases,
)
from ordermart.transforms.parties import (
    customer_states,
    product_categories,
    scores_per_order,
    seller_states,
)
from ordermart.transforms.payments import purchases_with_payments

UNKNOWN = "unknown"


def is_late_delivery() -> Column:
    """Return whether an order was delivered after its estimated date, or null if either date is null."""
    return col("delivery_day") > col("estimate_day")


def seller_scorecard(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute units, sales, orders, cancellations, late handover rate and mean review score per seller."""
    headers = deduplicate_orders(orders).withColumn(
        "canceled", col("order_status") == "canceled"
    )
    orders_with_scores = headers.join(scores_per_order(reviews), "order_id", "full")
    is_late_handover = col("carrier_at") > col("ship_by")
    line_items = deduplicate_items(
        items, "seller_id", "price", parse_time("shipping_limit_date").alias("ship_by")
    )
    per_order = lookup(line_items, orders_with_scores, "order_id", "left").groupBy(
        "seller_id", "order_id", "canceled", "review_count", "score_sum"
    )
    shipments = per_order.agg(
        count("*").alias("units"),
        F.sum("price").alias("sales"),
        count(is_late_handover).alias("timed"),
        count_if(is_late_handover).alias("late"),
    )
    return shipments.groupBy("seller_id").agg(
        F.sum("units").alias("units"),
        total("sales").alias("sales"),
        count("*").alias("order_count"),
        count_if("canceled").alias("canceled_orders"),
        ratio(F.sum("late"), F.sum("timed")).alias("late_share"),
        ratio(F.sum("score_sum"), F.sum("review_count")).alias("mean_score"),
    )


def delivery_by_lane(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute shipments, freight, delivery days and late delivery rate per seller state and customer state.

    A shipment is one seller's items within a delivered order.
    """
    lane_cols = ["seller_state", "customer_state"]
    delivered = filter_not_null(
        get_purchases(orders), "delivery_day", "estimate_day"
    ).withColumns(
        {"days": datediff("delivery_day", "purchase_day"), "late": is_late_delivery()}
    )
    line_items = deduplicate_items(items, "seller_id", "freight_value")
    shipment_freight = sum_by(
        line_items, ["order_id", "seller_id"], freight="freight_value"
    )
    shipments = join_order_header(
        lookup(shipment_freight, seller_states(sellers), "seller_id", "left"),
        lookup(delivered, customer_states(customers), "customer_id", "left"),
    )
    measures = F.sum("freight").alias("freight"), count_if("late").alias("late")
    per_lane = rank_values(
        shipments.fillna(UNKNOWN, lane_cols), lane_cols, "days", *measures
    ).groupBy(lane_cols)
    return per_lane.agg(
        F.sum("value_count").alias("shipments"),
        total("freight").alias("freight"),
        quantile("days", 50).alias("median_days"),
        quantile("days", 90).alias("p90_days"),
        ratio(F.sum("late"), F.sum("value_count")).alias("late_share"),
    )


def delivery_weekdays(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute order counts and shares by delivery weekday (null if undelivered) for each purchase weekday.

    Both dates are looked up in the date dimension, so weekdays follow its numbering.
    """
    dated = lookup_date(orders, dim_date, "order_purchase_timestamp", "purchase_key")
    dated = lookup_optional_date(
        dated, dim_date, "order_delivered_customer_date", "delivery_key"
    )
    counts = (
        dated.dropDuplicates(["order_id"])
        .groupBy("purchase_key", "delivery_key")
        .count()
    )
    for role in ("purchase", "delivery"):
        weekdays = select_and_rename(
            dim_date, {"date_key": f"{role}_key", "day_of_week": f"{role}_weekday"}
        )
        counts = lookup(counts, weekdays, f"{role}_key", "left")
    order_count = F.sum("count")
    share = decimal_ratio(
        order_count, F.sum(order_count).over(Window.partitionBy("purchase_weekday"))
    )
    per_pair = counts.groupBy("purchase_weekday", "delivery_weekday")
    return per_pair.agg(order_count.alias("order_count"), share.alias("order_share"))


def category_review_scores(
    reviews: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate review scores by category and on-time status. A review counts once per category in its order."""
    delivery = (
        when(is_late_delivery(), "late")
        .when(~is_late_delivery(), "on_time")
        .otherwise(UNKNOWN)
    )
    reviewed = (
        deduplicate_orders(orders)
        .withColumn("delivery", delivery)
        .join(scores_per_order(reviews), "order_id")
    )
    categories = distinct_rows(
        lookup(items, product_categories(products), "product_id"),
        "order_id",
        "category_name",
    )
    review_count = F.sum("review_count")
    per_category = categories.join(reviewed, "order_id").groupBy(
        "category_name", "delivery"
    )
    return per_category.agg(
        review_count.alias("review_count"),
        ratio(F.sum("score_sum"), review_count).alias("mean_score"),
        ratio(F.sum("low_count"), review_count).alias("low_share"),
    )


def open_order_backlog(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the daily count and value of undelivered orders, and the number that are overdue.

    Instead of exploding each order into one row per open day, emit deltas on the days it enters and
    leaves each metric, then take a running sum by date.
    """
    purchases = purchases_with_payments(
        orders.filter(col("order_status") != "canceled"), payments
    )
    open_day = unix_date("purchase_day")
    overdue_day = when(
        isnotnull("estimate_day"), greatest(open_day, unix_date("estimate_day") + 1)
    )
    order_value = coalesce_zero("paid").cast(TOTAL)
    zero = lit(0).cast(TOTAL)

    def get_close_day(start: Column) -> Column:
        return when(
            isnotnull("delivery_day") & isnotnull(start),
            greatest(start, unix_date("delivery_day")),
        )

    def make_delta(
        day: Column, open_orders: int, open_value: Column, overdue_orders: int
    ) -> list[Column]:
        return [day, lit(open_orders), open_value, lit(overdue_orders)]

    metric_cols = ["open_orders", "open_value", "overdue_orders"]
    deltas = stack(
        lit(4),
        *make_delta(open_day, 1, order_value, 0),
        *make_delta(get_close_day(open_day), -1, -order_value, 0),
        *make_delta(overdue_day, 0, zero, 1),
        *make_delta(get_close_day(overdue_day), 0, zero, -1),
    )
    per_day = filter_not_null(
        purchases.select(deltas.alias("day", *metric_cols)), "day"
    ).groupBy("day")
    last_purchase = F.max(when(F.max("open_orders") == 1, col("day"))).over(
        Window.partitionBy()
    )
    daily = per_day.agg(
        *(F.sum(name).alias(name) for name in metric_cols),
        last_purchase.alias("last_purchase"),
    )
    series = fill_gaps(
        daily.filter("day <= last_purchase").drop("last_purchase"), "day"
    )
    backlog = series.withColumns(
        {name: F.sum(name).over(Window.orderBy("day")) for name in metric_cols}
    )
    return backlog.withColumns(
        {"day": date_from_unix_date("day"), "open_value": col("open_value").cast(TOTAL)}
    )
