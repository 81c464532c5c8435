"""Product sales rankings and market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lit,
    size,
    sort_array,
)

from ordermart.functions import case_when
from ordermart.functions.money import ratio, round_money, total
from ordermart.functions.times import month_start
from ordermart.operators import baskets
from ordermart.operators.joins import join_order_header, lookup
from ordermart.operators.numbering import build_id_mapping
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.relational import sum_by
from ordermart.operators.windows import group_sum, over_blocks, row_number, running_sum
from ordermart.session import run_concurrently, shuffle_partitions
from ordermart.sources.scratch import keeping_only_result, materialize
from ordermart.transforms.orders import deduplicate_items, get_purchases
from ordermart.transforms.parties import product_categories

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_CLASSES = {"A": 80, "B": 95, "C": 100}


def top_products(
    items: DataFrame, orders: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products by sales for each category and purchase month.

    Spark keeps only ``k`` rows per group both before and after the window's shuffle.
    """
    order_months = get_purchases(orders).select(
        "order_id", month_start("purchase_day").alias("month")
    )
    per_product = join_order_header(
        deduplicate_items(items, "product_id", "price"), order_months
    ).groupBy("month", "product_id")
    sales = per_product.agg(count("*").alias("units"), F.sum("price").alias("sales"))
    window = Window.partitionBy("month", "category_name").orderBy(
        desc("sales"), "product_id"
    )
    ranked = sales.join(product_categories(products), "product_id").withColumn(
        "position", F.row_number().over(window)
    )
    top_k = ranked.filter(col("position") <= k)
    return top_k.select(
        "month", "category_name", "position", "product_id", "units", "sales"
    )


def category_price_stats(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units sold and the mean, exact median and exact 99th percentile price per category."""
    prices = deduplicate_items(
        lookup(items, product_categories(products), "product_id"),
        "category_name",
        "price",
    )
    ranked = rank_values(
        prices, ["category_name"], "price", F.sum("price").alias("sales")
    )
    return ranked.groupBy("category_name").agg(
        F.sum("value_count").alias("units"),
        round_money(total("sales") / F.sum("value_count")).alias("mean_price"),
        quantile("price", 50).alias("median_price"),
        quantile("price", 99).alias("p99_price"),
    )


def abc_classes(items: DataFrame) -> DataFrame:
    """Rank products with positive sales and add their cumulative sales share and ABC class."""
    sales = sum_by(
        deduplicate_items(items, "product_id", "price"), ["product_id"], sales="price"
    ).filter("sales > 0")
    order_by = [-col("sales"), "product_id"]
    ranked = over_blocks(
        sales,
        [],
        order_by,
        position=row_number(),
        so_far=running_sum("sales"),
        overall=group_sum("sales"),
    )
    preceding_sales = col("so_far") - col("sales")
    cases = [
        (preceding_sales * 100 < col("overall") * percent, name)
        for name, percent in ABC_CLASSES.items()
    ]
    abc_columns = {
        "cumulative_share": ratio("so_far", "overall"),
        "abc_class": case_when(cases),
    }
    return ranked.withColumns(abc_columns).drop("so_far", "overall")


@keeping_only_result
def bought_together(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with lift and confidence in both directions."""
    basket_items = materialize(_order_products(items))
    order_count = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    pairs = baskets.frequent_pairs(basket_items, min_orders)
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "together",
        ratio("together", "baskets_a").alias("confidence_a"),
        ratio("together", "baskets_b").alias("confidence_b"),
        ratio(
            col("together") * order_count,
            col("baskets_a").cast("double") * col("baskets_b"),
        ).alias("lift"),
    )


@keeping_only_result
def centrality(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each product ever bought with another."""
    order_ids = build_id_mapping(items, "order_id", "basket")
    product_ids = build_id_mapping(items, "product_id", "item")
    encoded = lookup(
        lookup(items, order_ids, "order_id"), product_ids, "product_id", "left"
    )
    basket_items = baskets.filter_multi_item_baskets(
        encoded.select("basket", "item").distinct()
    )
    metrics = baskets.neighbour_counts, partial(
        baskets.page_rank, iterations=iterations, damping=damping
    )
    neighbours, scores = run_concurrently(
        items.sparkSession, lambda metric: metric(basket_items), metrics
    ).values()
    return (
        neighbours.join(scores, "item")
        .join(product_ids, "item")
        .select("product_id", "neighbours", "score")
    )


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find frequent itemsets of two or more categories that meet both ``min_baskets`` and ``min_support``.

    Basket size is bounded by the number of categories, regardless of how many lines an order has.
    """
    per_order = lookup(items, product_categories(products), "product_id").groupBy(
        "order_id"
    )
    category_baskets = materialize(
        per_order.agg(collect_set("category_name").alias("items")).select("items")
    )
    basket_count = category_baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    # FP-growth converts support back to a count by rounding up; subtract 0.5 to absorb floating-point error.
    support_threshold = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    fp_growth = FPGrowth(
        minSupport=support_threshold,
        numPartitions=shuffle_partitions(items.sparkSession),
    )
    itemsets = fp_growth.fit(category_baskets).freqItemsets
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), " + ").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        ratio("freq", lit(basket_count)).alias("support"),
    )


def _order_products(items: DataFrame) -> DataFrame:
    return items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    ).distinct()
