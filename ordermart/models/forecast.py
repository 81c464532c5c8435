"""Forecast daily sales as the product of the recent overall level, weekly seasonality and category share."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
)

from ordermart.functions.money import coalesce_zero, ratio
from ordermart.operators.joins import join_order_header, lookup
from ordermart.operators.relational import sum_by
from ordermart.operators.timeline import fill_gaps
from ordermart.transforms.orders import deduplicate_items, get_purchases
from ordermart.transforms.parties import product_categories

# Half-lives, in weeks, of the exponential decay over the full history. The level drifts and is estimated from
# plenty of data; seasonality and category shares are stable but need many weeks to estimate.
LEVEL_HALF_LIFE = 4
SEASONALITY_HALF_LIFE = 26


def daily_category_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate ``sales`` by category and purchase ``day``. Days without sales have no row."""
    line_items = deduplicate_items(
        lookup(items, product_categories(products), "product_id"),
        "category_name",
        "price",
    )
    purchased_items = join_order_header(line_items, get_purchases(orders))
    return sum_by(
        purchased_items,
        ["category_name", col("purchase_day").alias("day")],
        sales="price",
    )


def forecast_sales(daily_sales: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Return daily ``forecast_sales`` and ``actual_sales`` from the cutoff on, for each category with earlier sales.

    Level and seasonality are weighted medians over all weeks, so they are robust to mistyped prices and sales spikes.
    Seasonality is pooled across categories, because small ones are too sparse to estimate their own. Every group here
    has at most one row per calendar day or per category.
    """
    sales_by_offset = daily_sales.select(
        "category_name", datediff("day", lit(cutoff)).alias("ahead"), "sales"
    )
    weekday = pmod("ahead", lit(7))
    history = fill_gaps(
        sales_by_offset.filter("ahead < 0"),
        "ahead",
        group=["category_name"],
        through=lit(-1),
    )
    history = history.withColumns({"week": floor(col("ahead") / 7), "weekday": weekday})

    future = _forecast_weekly_sales(history).withColumn(
        "ahead", explode(sequence(lit(0), lit(days - 1)))
    )
    with_seasonality = future.withColumn("weekday", weekday).join(
        _weekday_seasonality(history), "weekday", "left"
    )
    forecast = greatest(
        col("weekly_sales") * coalesce("weekday_share", lit(1 / 7)), lit(0.0)
    )
    return with_seasonality.join(
        sales_by_offset, ["category_name", "ahead"], "left"
    ).select(
        "category_name",
        date_add(lit(cutoff), "ahead").alias("day"),
        coalesce_zero("sales").alias("actual_sales"),
        forecast.alias("forecast_sales"),
    )


def _forecast_weekly_sales(history: DataFrame) -> DataFrame:
    """Forecast each category's weekly sales as its average share times the recent overall sales level.

    Shares are averaged on a square-root scale. This dampens outlier weeks and, unlike a median, keeps low-volume
    categories above 0.
    """
    weekly = sum_by(history, ["category_name", "week"], sales="sales")
    weekly = weekly.withColumn("shop", F.sum("sales").over(Window.partitionBy("week")))
    sqrt_share = sqrt(greatest(ratio("sales", "shop"), lit(0.0)))
    weight = _decay_weight(SEASONALITY_HALF_LIFE)
    share = (F.sum(sqrt_share * weight) / F.sum(weight)) ** 2
    level = percentile("shop", 0.5, _decay_weight(LEVEL_HALF_LIFE))
    return weekly.groupBy("category_name").agg((share * level).alias("weekly_sales"))


def _weekday_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each weekday's share of weekly sales."""
    median_sales = percentile("sales", 0.5, _decay_weight(SEASONALITY_HALF_LIFE))
    per_weekday = sum_by(history, ["week", "weekday"], sales="sales").groupBy("weekday")
    return per_weekday.agg(
        ratio(median_sales, F.sum(median_sales).over(Window.partitionBy())).alias(
            "weekday_share"
        )
    )


def _decay_weight(half_life: int) -> Column:
    """Return the exponential decay weight for ``week`` as a positive integer, as ``percentile`` requires."""
    return floor(F.pow(2, 40 + col("week") / half_life)) + 1
