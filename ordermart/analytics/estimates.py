"""Approximate metrics from bounded-size sketches and sampling, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    sqrt,
    stack,
    unix_date,
    when,
    xxhash64,
)

from ordermart.functions.money import ratio
from ordermart.functions.times import month_start, year_month
from ordermart.operators.relational import (
    conditional_count,
    select_and_rename,
    filter_not_null,
)
from ordermart.transforms.orders import purchase_days
from ordermart.transforms.payments import purchases_with_payments

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of purchasing customers for each purchase ``day``."""
    per_day = purchase_days(orders).groupBy(col("purchase_day").alias("day"))
    return per_day.agg(
        hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("sketch")
    )


def active_customers(
    sketches: DataFrame, window_sizes: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Estimate distinct customers per day and trailing window size, using only the daily sketches.

    The date range is split into blocks of the window size. Each window is the union of one block's prefix
    and the previous block's suffix, so a yearly window needs no more merges than a weekly one.
    """
    daily_sketches = sketches.select(unix_date("day").alias("number"), "sketch")
    date_range = daily_sketches.agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    days = date_range.withColumn("window_days", explode(lit(list(window_sizes))))
    days = days.withColumn(
        "number", explode(sequence(col("first") - col("window_days") + 1, "last"))
    )
    block_window = Window.partitionBy(
        "window_days", floor(col("number") / col("window_days"))
    )

    def cumulative_union(sort_order: Column) -> Column:
        # An empty union has the default lgConfigK and could not be merged with the other sketches.
        running_window = block_window.orderBy(sort_order)
        return when(
            count("sketch").over(running_window) > 0,
            hll_union_agg("sketch").over(running_window),
        )

    partials = days.join(daily_sketches, "number", "left").withColumns(
        {
            "up_to": cumulative_union(asc("number")),
            "from_on": cumulative_union(desc("number")),
        }
    )
    stacked = stack(
        lit(2),
        *("number", "up_to", col("number") >= col("first")),
        *(col("number") + col("window_days") - 1, "from_on", lit(False)),
    )
    per_window = partials.select(
        "window_days", stacked.alias("ends", "sketch", "in_span")
    ).groupBy("ends", "window_days")
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    counts = per_window.agg(
        estimate.alias("active_customers"), bool_or("in_span").alias("in_span")
    )
    return counts.filter("in_span").select(
        date_from_unix_date("ends").alias("day"), "window_days", "active_customers"
    )


def order_value_quantiles(
    orders: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per month and for ``all``, with relative rank error at most 1/``accuracy``."""
    paid_orders = filter_not_null(purchases_with_payments(orders, payments), "paid")
    values = paid_orders.select(
        explode(array(year_month("purchase_day"), lit("all"))).alias("period"), "paid"
    )
    estimates = percentile_approx(
        "paid", [percentile / 100 for percentile in percentiles], accuracy
    )
    summary = values.groupBy("period").agg(
        count("*").alias("order_count"),
        map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded = summary.select(
        "period", "order_count", explode("estimates").alias("percentile", "order_value")
    )
    return exploded.select("period", "percentile", "order_count", "order_value")


def heavy_hitters(items: DataFrame, inverse_support: int = 100) -> DataFrame:
    """Return the products and sellers in at least 1/``inverse_support`` of item rows, with their row counts.

    The first pass keeps ``2 * inverse_support`` counters per column, so it has no false negatives. The second
    counts only those candidates. Neither pass shuffles more than a few hundred ids per task.
    """
    ids = select_and_rename(items, {"product_id": "product", "seller_id": "seller"})
    freq_items = ids.freqItems(ids.columns, support=0.5 / inverse_support).first()
    candidates = {
        name: when(col(name).isin(values), col(name))
        for name, values in zip(ids.columns, freq_items)
    }
    per_id = (
        ids.withColumns(candidates)
        .unpivot([], ids.columns, "kind", "id")
        .groupBy("kind", "id")
    )
    row_count = count("*")
    counts = per_id.agg(
        row_count.alias("row_estimate"),
        F.sum(row_count).over(Window.partitionBy("kind")).alias("all_rows"),
    )
    return (
        filter_not_null(counts, "id")
        .filter(col("row_estimate") * inverse_support >= col("all_rows"))
        .drop("all_rows")
    )


def sampled_retention(orders: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Estimate the retention rate and its standard error from a deterministic sample of customers.

    Sampling on a hash of the customer id keeps all orders of each sampled customer and filters out
    the rest before any parsing or shuffling.
    """
    scaled_hash = xxhash64("customer_id") / 2.0**64 + 0.5
    month = month_start("purchase_day")
    sample = purchase_days(orders.filter(scaled_hash <= fraction)).groupBy(
        "customer_id"
    )
    counts = conditional_count(
        sample.agg((F.min(month) < F.max(month)).alias("repeats")), col("repeats")
    )
    rate = ratio("matched", "total")
    return counts.select(
        col("total").alias("sampled_customers"),
        rate.alias("retention_rate"),
        sqrt(ratio(rate * (1 - rate), "total")).alias("standard_error"),
    )
