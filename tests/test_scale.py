"""Regression tests for the query plan properties that let the jobs scale to very large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from ordermart import schemas
from ordermart.analytics import jobs as analytics
from ordermart.analytics.headline import feed_categories
from ordermart.analytics.products import bought_together, centrality
from ordermart.operators import baskets
from ordermart.operators.joins import lookup
from ordermart.operators.spelling import commonest_neighbour
from ordermart.plans.append_load import append_delivery
from ordermart.plans.full_load import replace_tables
from ordermart.session import configured
from ordermart.sources.inputs import read_feeds
from ordermart.transforms import jobs as transforms
from ordermart.warehouse.star import load_tables
from tests.helpers import (
    get_executed_plan,
    create_feed_dfs,
    rows_of,
    track_shuffled_rows,
)
from tests.shops import build_small_shop

# Simulate large inputs: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        result_df = (
            joined_df.groupBy("key")
            .agg(F.max("text").alias("text"), F.max("count"))
            .agg(F.max("text"))
        )
        result_df.collect()
        return "skew=true" in get_executed_plan(result_df)

    assert uses_skew_join(lookup(df, counts_df, "key"))
    assert not uses_skew_join(df.join(counts_df, "key"))


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (analytics.monthly_revenue, 3, 8),
        (analytics.top_categories, 4, 11),
        (analytics.retention_rate, 2, 3),
        (analytics.cohort_retention, 1, 3),
        (transforms.order_totals, 1, 2),
        (transforms.number_order_lines, 1, 5),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_scan_each_table_once_and_stay_within_shuffle_limit(
    spark, source_dirs, job, scans, shuffles
):
    result_df = job(spark, source_dirs["sample"])
    result_df.collect()
    plan = get_executed_plan(result_df)
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"- Exchange ", plan)) <= shuffles
    assert "BroadcastExchange" not in plan


def test_unused_columns_are_pruned(spark, source_dirs):
    plan = get_executed_plan(
        analytics.daily_revenue_trend(spark, source_dirs["sample"])
    )
    scanned_columns = set(
        re.findall(r"(\w+)#", ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )
    assert scanned_columns == {
        "order_id",
        "order_purchase_timestamp",
        "payment_sequential",
        "payment_value",
    }


def test_top_k_queries_apply_limit_before_shuffle(spark, source_dirs):
    assert "TakeOrderedAndProject" in get_executed_plan(
        analytics.top_categories(spark, source_dirs["sample"])
    )
    plan = get_executed_plan(
        analytics.top_products_per_category(spark, source_dirs["sample"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_very_large_baskets_are_not_expanded_into_pairs(spark):
    """Expanding either large basket into item pairs would produce over a billion rows."""
    products = spark.range(60_000).select(col("id").cast("string").alias("product_id"))
    large_df = products.withColumn("order_id", explode(lit(["all", "all again"])))
    items = large_df.union(
        spark.createDataFrame(
            [("1", "small"), ("2", "small"), ("other", "small")], large_df.schema
        )
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert [row[:3] for row in bought_together(items).collect()] == [("1", "2", 3)]
        degrees = centrality(items, iterations=1).groupBy("neighbours").count()
        assert dict(degrees.collect()) == {59_999: 59_998, 60_000: 2, 2: 1}


def test_shuffle_size_is_bounded_by_input_size_for_many_large_baskets(spark):
    """Each of 200 baskets shares half of its 1,000 items with the next, and every item is also in a small basket."""
    basket_ids_expr = "array(id div 500, (id div 500 + 1) % 200, 1000 + id div 2)"
    members = spark.range(100_000).selectExpr(
        f"explode({basket_ids_expr}) AS basket", "id AS item"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}), track_shuffled_rows(
        spark
    ) as rows_per_stage:
        degrees = (
            baskets.neighbour_counts(baskets.filter_multi_item_baskets(members))
            .groupBy("neighbours")
            .count()
        )
        assert degrees.collect() == [(1499, 100_000)]
        assert baskets.frequent_pairs(members, 3).groupBy(
            "together"
        ).count().collect() == [(3, 50_000)]
    assert max(rows_per_stage) <= 300_000


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    """Comparing all pairs of names would produce 72 million rows."""
    names = spark.range(6000).selectExpr(
        "'the very long name of a town, part ' || left(sha1(string(id)), 12) AS name"
    )
    texts = names.selectExpr(
        "'AA' AS group", "stack(2, name, 5, name || '?', 1) AS (text, uses)"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}), track_shuffled_rows(
        spark
    ) as rows_per_stage:
        matches = commonest_neighbour(texts)
        assert matches.groupBy(
            expr("text = neighbour || '?'"), "distance"
        ).count().collect() == [(True, 1, 6000)]
    assert max(rows_per_stage) <= 150 * 12_000


def test_top_categories_shuffles_item_rows_once(spark):
    feeds = create_feed_dfs(spark, build_small_shop())
    items = (
        feeds[schemas.ITEMS]
        .filter("price > 10")
        .withColumn("order_item_id", expr("explode(sequence(1, 1000))"))
    )
    with track_shuffled_rows(spark) as rows_per_stage:
        ranking = feed_categories(
            items,
            feeds[schemas.PRODUCTS],
            feeds[schemas.TRANSLATION],
            feeds[schemas.SELLERS],
        )
        assert ranking.collect() == [("livros", 70_000), ("toys", 30_000)]
    assert [row_count for row_count in rows_per_stage if row_count > 100] == [4000]


def test_duplicate_rows_are_aggregated_before_shuffle(spark, database):
    feeds = create_feed_dfs(spark, build_small_shop())
    for feed in (schemas.ORDERS, schemas.ITEMS):
        feeds[feed] = (
            feeds[feed]
            .withColumn("copy", explode(sequence(lit(1), lit(5000))))
            .drop("copy")
        )
    with track_shuffled_rows(spark) as rows_per_stage:
        load_tables(feeds, database, *schemas.STAR)
    assert max(rows_per_stage) < 100


def test_small_append_does_not_shuffle_existing_tables(spark, source_dirs, database):
    """The broadcast threshold is set above the size of the incoming IDs and below that of the existing tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "8k",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(spark, conf):
        existing = replace_tables(read_feeds(spark, source_dirs["sample"]), database)
        growing_tables = (
            schemas.DIM_CUSTOMER,
            schemas.DIM_SELLER,
            schemas.DIM_PRODUCT,
            *schemas.FACT_FEEDS,
        )
        min_row_count = min(existing[table].count() for table in growing_tables)
        with track_shuffled_rows(spark) as rows_per_stage:
            appended = append_delivery(
                create_feed_dfs(spark, build_small_shop()), database, needs_order=True
            )
    assert rows_of(
        appended[schemas.FACT_REVIEWS].filter("review_id = 'r1'").select("order_id")
    ) == [("o1",)]
    assert max(rows_per_stage) < min_row_count / 2
