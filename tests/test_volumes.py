"""Test shuffle volume, per-task data size and output size with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ordermart import schemas
from ordermart.analytics.dashboards import sales_cube
from ordermart.analytics.products import centrality
from ordermart.models import recommendations
from ordermart.operators import sieves
from ordermart.operators.joins import filter_by_keys
from ordermart.plans import append_load, versioned_load
from ordermart.session import configured
from ordermart.sources import csv_files
from ordermart.warehouse import dimensions, facts
from ordermart.warehouse.audit import find_violations
from ordermart.warehouse.totals import reconciliation
from tests.helpers import (
    get_executed_plan,
    create_feed_dfs,
    create_df,
    rows_of,
    track_shuffled_bytes,
    track_shuffled_rows,
)
from tests.shops import build_small_shop

ROW_COUNT = 5000
# Total size of one ID column. The generated IDs are long enough to dominate the data size.
ID_BYTES = ROW_COUNT * 256


def generate_rows_with_long_ids(
    template_df: DataFrame, num_rows: int = ROW_COUNT, **seed_exprs: str
) -> DataFrame:
    """Replicate the template's first row, setting each named column to a 256-character hash of its SQL expression."""
    id_columns = {
        name: expr(
            f"sha2('{name}' || ({seed_expr}), 512) || sha2(({seed_expr}) || '{name}', 512)"
        )
        for name, seed_expr in seed_exprs.items()
    }
    literal_columns = {
        field.name: lit(value).cast(field.dataType)
        for field, value in zip(template_df.schema, template_df.first())
    }
    return (
        template_df.sparkSession.range(num_rows, numPartitions=2)
        .withColumns(literal_columns | id_columns)
        .drop("id")
    )


@pytest.fixture(scope="module")
def feeds(spark):
    return create_feed_dfs(spark, build_small_shop())


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        yield


def test_recommendations_shuffle_as_arrays_and_are_independent_of_chunking(
    spark, monkeypatch
):
    columns = (
        "string(id div 20) AS customer_id",
        "string(pmod(hash(id), 1000)) AS product_id",
        "id",
    )
    purchases = (
        spark.range(6000)
        .selectExpr(*columns)
        .groupBy("customer_id", "product_id")
        .min("id")
    )
    history = purchases.toDF("customer_id", "product_id", "first_bought")
    with track_shuffled_rows(spark) as rows_per_stage:
        baseline_rows = rows_of(recommendations.recommend(history))
    assert len(baseline_rows) == 3000
    assert max(rows_per_stage) <= 16 * 6000

    monkeypatch.setattr(recommendations, "_PART_PRODUCTS", 7)
    monkeypatch.setattr(recommendations, "_RANK_SPANS", 3)
    assert rows_of(recommendations.recommend(history)) == baseline_rows


def test_sales_cube_partition_count_scales_with_item_count(spark, feeds):
    lookup_dfs = (
        feeds[schemas.PRODUCTS],
        feeds[schemas.TRANSLATION],
        feeds[schemas.SELLERS],
    )

    def get_partition_count(item_count: int) -> int:
        cube = sales_cube(
            spark.range(item_count).crossJoin(feeds[schemas.ITEMS].limit(1)),
            *lookup_dfs,
        )
        return int(
            re.search(
                r"hashpartitioning\(order_id#\d+, (\d+)\), REPARTITION",
                get_executed_plan(cube),
            )[1]
        )

    assert [
        get_partition_count(item_count) for item_count in (10, 1_000_000, 10_000_000)
    ] == [4, 8, 80]


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS], ids=["full", "roomy"])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    df = spark.range(900).selectExpr(
        "nullif(id % 600, 7) AS key", "if(id % 2 = 0, 'even', NULL) AS note"
    )
    assert rows_of(sieves.deduplicate_rows(df)) == rows_of(df.distinct())
    keys_df = spark.range(200, 500).selectExpr("int(id) AS key")
    assert (
        sieves.bloom_prefilter(df, keys_df, ["key"])
        .filter("key BETWEEN 200 AND 499")
        .count()
        == 400
    )


def test_items_are_shuffled_once_and_without_their_product_and_seller_ids(spark, feeds):
    items = generate_rows_with_long_ids(
        feeds[schemas.ITEMS],
        order_id="greatest(id, 9)",
        product_id="id div 50",
        seller_id="0",
    )
    products = generate_rows_with_long_ids(feeds[schemas.PRODUCTS], 99, product_id="id")
    product_dim = dimensions.dim_product(
        products, dimensions.dim_category(feeds[schemas.TRANSLATION])
    )
    seller_dim = dimensions.dim_seller(
        generate_rows_with_long_ids(feeds[schemas.SELLERS], 1, seller_id="id")
    )
    with track_shuffled_bytes(spark) as bytes_per_stage:
        loaded_df, rejected_df = (
            facts.fact_order_items(items, product_dim, seller_dim, products)
            .tables()
            .values()
        )
    assert loaded_df.count() == ROW_COUNT - 9 - 50
    unmatched_df = items.join(products, "product_id", "left_anti").select(
        *items.columns, lit("unknown_product")
    )
    assert rows_of(rejected_df) == rows_of(unmatched_df)
    assert sum(bytes_per_stage) < 1.7 * ID_BYTES


def test_resolves_version_as_of_purchase_for_long_and_short_histories(spark, database):
    days = [f"2022-12-{day:02}" for day in range(1, 21)] + ["2023-02-01", "2024-01-01"]
    customer_updates = (
        f"{n},c1,u1,{10000 + n},Alba,AA,{day} 00:00:00,{day} 00:00:00"
        for n, day in enumerate(days)
    )
    seller_snapshots = (f"s1,{10000 + n},Alba,AA,{day}" for n, day in enumerate(days))
    shop = build_small_shop(
        {
            schemas.CUSTOMER_UPDATES: "\n".join(customer_updates),
            schemas.SELLER_SNAPSHOTS: "\n".join(seller_snapshots),
        }
    )
    inputs = {
        table: create_df(spark, table, shop.get(table, []))
        for table in versioned_load.INPUTS
    }
    star_tables = versioned_load.rebuild_versioned(inputs, database)

    def get_order_versions(
        fact: schemas.Table, dimension: schemas.Table, entity: str
    ) -> list[tuple]:
        version_by_key = dict(
            star_tables[dimension].select(f"{entity}_key", "version").collect()
        )
        return sorted(
            (row.order_id, version_by_key[row[f"{entity}_version_key"]])
            for row in star_tables[fact].collect()
        )

    customer_versions = get_order_versions(
        schemas.VERSIONED_ORDERS, schemas.DIM_CUSTOMER_VERSION, "customer"
    )
    assert customer_versions == [
        ("o1", 21),
        ("o2", 22),
        ("o3", 1),
        ("o4", 1),
        ("o5", 1),
    ]
    seller_versions = get_order_versions(
        schemas.VERSIONED_ITEMS, schemas.DIM_SELLER_VERSION, "seller"
    )
    assert seller_versions == [
        ("o1", 20),
        ("o1", 20),
        ("o2", 21),
        ("o3", 20),
        ("o6", 21),
    ]


def test_filter_by_keys_avoids_full_table_shuffle(spark):
    stored_df = spark.range(50_000).selectExpr("string(id) AS key", "id AS value")
    with track_shuffled_rows(spark) as rows_per_stage:
        filtered_rows = rows_of(
            filter_by_keys(
                stored_df, stored_df.filter("value % 100 = 0"), ["key"]
            ).select("value")
        )
    assert filtered_rows == [(value,) for value in range(0, 50_000, 100)]
    assert max(rows_per_stage) < 1000


def test_replayed_delivery_is_deduplicated_against_stored_rows_in_one_join(
    spark, feeds, database
):
    delivery = {
        schemas.PAYMENTS: generate_rows_with_long_ids(
            feeds[schemas.PAYMENTS], order_id="id"
        )
    }
    for max_shuffles in (1, 3):
        with track_shuffled_bytes(spark) as bytes_per_stage:
            stored_tables = append_load.append_delivery(delivery, database)
        assert stored_tables[schemas.FACT_PAYMENTS].count() == ROW_COUNT
        assert round(sum(bytes_per_stage) / ID_BYTES) <= max_shuffles


def test_compressed_export_is_smaller_and_round_trips(spark, feeds, tmp_path):
    reviews = generate_rows_with_long_ids(feeds[schemas.REVIEWS], review_id="id")
    reviews = reviews.withColumn("review_comment_message", lit('two "quoted",\nlines'))
    csv_files.write_export(spark, {schemas.REVIEWS: reviews}, str(tmp_path), "gzip")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/part-*")) < 0.7 * ID_BYTES
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        reloaded_tables = csv_files.read_export(spark, str(tmp_path), [schemas.REVIEWS])
        assert rows_of(reloaded_tables[schemas.REVIEWS]) == rows_of(reviews)


def test_quarantined_rows_match_late_arriving_parents_without_full_shuffle(
    spark, feeds, database
):
    quarantined_df = generate_rows_with_long_ids(
        feeds[schemas.ORDERS], order_id="id", customer_id="id"
    )
    database.write_table(
        schemas.quarantine_table(schemas.ORDERS),
        quarantined_df.withColumn("reason", lit("unknown_customer")),
    )
    customers = generate_rows_with_long_ids(
        feeds[schemas.CUSTOMERS], customer_id=f"id + {ROW_COUNT - 20}"
    )
    with track_shuffled_bytes(spark) as bytes_per_stage:
        affected_df = append_load._find_affected_rejects(
            schemas.ORDERS, feeds | {schemas.CUSTOMERS: customers}, database
        )
    assert affected_df.count() == 20
    assert sum(bytes_per_stage) < 0.5 * ID_BYTES


def test_product_centrality_is_computed_on_numeric_ids(spark, feeds):
    """Each order has two products, so that the co-purchase graph forms a single cycle."""
    items = generate_rows_with_long_ids(
        feeds[schemas.ITEMS],
        order_id="id div 2",
        product_id=f"(id + 1) div 2 % {ROW_COUNT // 2}",
    )
    with track_shuffled_bytes(spark) as bytes_per_stage:
        centrality_rows = rows_of(centrality(items, iterations=2))
    assert centrality_rows == [
        (product_id, 2, pytest.approx(2 / ROW_COUNT))
        for (product_id,) in rows_of(items.select("product_id").distinct())
    ]
    assert sum(bytes_per_stage) < 8 * ID_BYTES


def test_new_members_are_found_without_shuffling_the_stored_dimension(
    spark, feeds, database
):
    customers = generate_rows_with_long_ids(feeds[schemas.CUSTOMERS], customer_id="id")
    stored_dim = database.write_table(
        schemas.DIM_CUSTOMER, dimensions.dim_customer(customers)
    )
    incoming_df = generate_rows_with_long_ids(
        customers, 10, customer_id=f"id + {ROW_COUNT - 8}"
    )
    with track_shuffled_rows(spark) as rows_per_stage:
        new_members = dimensions.dim_customer(incoming_df, stored_dim).collect()
    assert sorted(row.customer_key for row in new_members) == [
        ROW_COUNT + 1,
        ROW_COUNT + 2,
    ]
    assert max(rows_per_stage) < 100


def test_audit_shuffles_only_candidate_duplicate_keys(spark, feeds):
    payments = generate_rows_with_long_ids(
        create_df(spark, schemas.FACT_PAYMENTS, [("o", 1, 1, 1, 5)]),
        order_id="greatest(id, 2)",
    )
    star_tables = {schemas.FACT_PAYMENTS: payments}
    star_tables[schemas.DIM_PAYMENT_TYPE] = dimensions.dim_payment_type(
        feeds[schemas.PAYMENTS]
    )
    with track_shuffled_bytes(spark) as bytes_per_stage:
        violations = rows_of(find_violations(star_tables, schemas.FACT_PAYMENTS))
    assert violations == [("fact_payments", "order_id, payment_seq", "primary_key", 3)]
    assert sum(bytes_per_stage) < 0.2 * ID_BYTES


def test_reconciliation_shuffles_only_candidate_duplicate_rows(spark, feeds, database):
    database.create_missing(schemas.FACT_FEEDS)
    payments = generate_rows_with_long_ids(
        feeds[schemas.PAYMENTS], order_id="greatest(id, 2)"
    )
    with track_shuffled_bytes(spark) as bytes_per_stage:
        reconciliation_rows = rows_of(
            reconciliation(feeds | {schemas.PAYMENTS: payments}, database)
        )
    assert ("fact_payments", ROW_COUNT, 2, 0, 0, ROW_COUNT - 2) in [
        row[:6] for row in reconciliation_rows
    ]
    assert sum(bytes_per_stage) < 0.2 * ID_BYTES


def test_parquet_output_is_smaller_than_raw_ids(feeds, database, tmp_path):
    payments = generate_rows_with_long_ids(feeds[schemas.PAYMENTS], order_id="id")
    assert rows_of(
        database.write_table(schemas.staging_table(schemas.PAYMENTS), payments)
    ) == rows_of(payments)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.7 * ID_BYTES
    )
