"""Tests for the load plans, using a small dataset with hand-calculated expected results."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from ordermart import schemas
from ordermart.analytics.headline import metrics_from_feeds, metrics_from_warehouse
from ordermart.analytics.jobs import publish_reports
from ordermart.analytics.questions import QUERIES, run_query
from ordermart.plans.append_load import append_delivery
from ordermart.plans.full_load import rebuild, replace_tables
from ordermart.plans.month_load import reload_month
from ordermart.plans.resumable_load import FINISHED, LoadJournal, load_resumably
from ordermart.plans.revenue_ledger import RevenueLedger
from ordermart.plans.staging import stage_valid_feeds, stage_lines
from ordermart.plans.versioned_load import INPUTS, rebuild_versioned
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    STAR,
    quarantine_table,
    staging_table,
)
from ordermart.sources import filesystem
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_feeds
from ordermart.transforms.orders import get_purchases
from ordermart.warehouse.audit import (
    ConstraintError,
    validate_constraints,
    find_violations,
)
from ordermart.warehouse.star import reset_warehouse
from ordermart.warehouse.totals import (
    monthly_totals,
    reconciliation,
    table_changes,
    table_totals,
)
from tests.helpers import create_feed_dfs, create_df, rows_of
from tests.shops import parse_csv_rows, build_small_shop

ORDER_TIMESTAMPS_CSV = "2023-04-01 10:00:00,2023-04-01 11:00:00,,,2023-04-09 00:00:00"


def read_star_tables(warehouse: Database) -> dict:
    return {table: rows_of(warehouse.read(table)) for table in STAR}


def read_quarantine_reasons(warehouse: Database, feed: schemas.Table) -> list[tuple]:
    return rows_of(warehouse.read(quarantine_table(feed)).select(feed.key[0], "reason"))


def files(warehouse: Database, dir_glob: str = "[!_]*") -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.location).glob(f"{dir_glob}/**/*.parquet")
    }


@pytest.fixture(scope="module")
def feeds(spark):
    return create_feed_dfs(spark, build_small_shop())


@pytest.fixture(scope="module")
def loaded(spark, feeds) -> Database:
    warehouse = Database(spark)
    rebuild(feeds, warehouse)
    return warehouse


@pytest.fixture
def copy(loaded, database) -> Database:
    shutil.copytree(loaded.location, database.location)
    return database


def test_full_load_populates_all_tables(loaded):
    assert rows_of(table_totals(loaded)) == [
        ("dim_category", 2, 0, None),
        ("dim_customer", 4, 0, None),
        ("dim_date", 9, 0, None),
        ("dim_payment_type", 3, 0, None),
        ("dim_product", 2, 0, None),
        ("dim_review_score", 1, 0, None),
        ("dim_seller", 1, 0, None),
        ("fact_order_items", 4, 1, 110),
        ("fact_orders", 5, 1, None),
        ("fact_payments", 5, 0, 165),
        ("fact_reviews", 1, 0, None),
    ]
    assert rows_of(loaded.read(schemas.DIM_DATE))[0] == (
        20230101,
        date(2023, 1, 1),
        2023,
        1,
        1,
        1,
        1,
    )
    assert rows_of(loaded.read(schemas.FACT_REVIEWS)) == [
        ("r1", "o1", 1, 20230131, 20230201)
    ]
    expected_totals = [
        ("2023-01", 4, 2, 30, 3, 77),
        ("2023-02", 1, 1, 30, 1, 33),
        ("none", 0, 1, 50, 1, 55),
    ]
    assert rows_of(monthly_totals(loaded.read_all(STAR))) == expected_totals


def test_rejected_rows_are_quarantined_with_all_columns(loaded):
    shop = build_small_shop()
    assert rows_of(loaded.read(quarantine_table(ORDERS))) == [
        (*shop[ORDERS][5], "unknown_customer")
    ]
    assert rows_of(loaded.read(quarantine_table(ITEMS))) == [
        (*shop[ITEMS][3], "untranslated_product")
    ]


def test_warehouse_metrics_match_feed_metrics(loaded, feeds):
    for metrics in (
        metrics_from_warehouse(loaded.read_all(STAR)),
        metrics_from_feeds(feeds),
    ):
        assert metrics.revenue.collect() == [(2023, 1, 77), (2023, 2, 33)]
        assert metrics.categories.collect() == [("livros", 70), ("toys", 40)]
        assert metrics.retention.collect() == [(3, 1, pytest.approx(1 / 3))]


def test_audit_detects_each_violation_type(loaded):
    star = loaded.read_all(STAR)
    reviews = star[schemas.FACT_REVIEWS]
    invalid = reviews.withColumns(
        {"order_id": lit("x" * 33), "answer_date_key": lit(None)}
    )
    actual = find_violations(
        star | {schemas.FACT_REVIEWS: reviews.union(invalid)},
        schemas.FACT_REVIEWS,
        widths=True,
    )
    assert rows_of(actual.drop("table_name")) == [
        ("answer_date_key", "required", 1),
        ("order_id", "foreign_key", 1),
        ("order_id", "width", 1),
        ("review_id", "primary_key", 2),
    ]


def test_reconciliation_reports_missing_rows(spark, loaded):
    updated_feeds = create_feed_dfs(
        spark, build_small_shop({PAYMENTS: "o2,2,cash,1,0.50"})
    )
    diffs = reconciliation(updated_feeds, loaded).filter(
        "unexplained_rows <> 0 OR unexplained_amount <> 0"
    )
    assert rows_of(
        diffs.select("table_name", "unexplained_rows", "unexplained_amount")
    ) == [("fact_payments", 1, 0.5)]


def test_rebuild_overwrites_tables_unless_validation_fails(
    spark, feeds, loaded, database
):
    rebuild(
        create_feed_dfs(
            spark, build_small_shop({ORDERS: f"o7,c4,invoiced,{ORDER_TIMESTAMPS_CSV}"})
        ),
        database,
    )
    rebuild(feeds, database, empty_staging=True)
    assert all(database.read(staging_table(feed)).isEmpty() for feed in schemas.FEEDS)
    with pytest.raises(
        ConstraintError, match="fact_orders.order_id primary_key: 2 rows"
    ):
        rebuild(
            create_feed_dfs(
                spark,
                build_small_shop({ORDERS: f"o2,c4,invoiced,{ORDER_TIMESTAMPS_CSV}"}),
            ),
            database,
        )
    assert read_star_tables(database) == read_star_tables(loaded)


def test_failed_write_preserves_existing_tables(feeds, copy):
    files_before = files(copy)
    failing_items = feeds[ITEMS].withColumn(
        "price", expr("if(price < 30, price, raise_error('broken'))")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        replace_tables(feeds | {ITEMS: failing_items}, copy)
    with pytest.raises((PySparkException, Py4JJavaError), match="broken"):
        reload_month(feeds | {ITEMS: failing_items}, copy, 2023, 2)
    assert files_before.items() <= files(copy).items()
    assert files(copy, "fact_*").keys() <= files_before.keys()


def test_partial_table_swap_is_rolled_back(copy, monkeypatch):
    files_before = files(copy)
    original_move = filesystem.move

    def fail_on_payments_move(spark, source: str, target: str) -> None:
        if "_drafts" in source and source.endswith("fact_payments"):
            raise OSError("refused")
        original_move(spark, source, target)

    monkeypatch.setattr(filesystem, "move", fail_on_payments_move)
    with pytest.raises(OSError, match="refused"):
        copy.replace_all(
            {fact: copy.read(fact).limit(1) for fact in schemas.FACT_FEEDS}
        )
    assert files(copy) == files_before


def test_read_month_prunes_other_partitions(copy):
    for file in files(copy, "fact_orders/year=2023/month=1"):
        file.write_bytes(b"made unreadable for this test")
    assert rows_of(
        copy.read_month(schemas.FACT_ORDERS, 2023, 2).select("order_id")
    ) == [("o2",)]


def test_reload_month_preserves_other_partitions_and_surrogate_keys(
    spark, loaded, copy
):
    corrected = build_small_shop(
        {
            schemas.PRODUCTS: "p0,toys,,,,,,,",
            ITEMS: "o2,2,p0,s1,2023-02-20 10:00:00,7.00,0.00",
        }
    )
    corrected[ITEMS] = [
        item for item in corrected[ITEMS] if item[:2] not in {("o2", 1), ("o1", 1)}
    ]
    other_partition_files = files(copy, "fact_*/year=2023/month=[13]")
    for _ in range(2):
        reload_month(create_feed_dfs(spark, corrected), copy, 2023, 2)
    assert files(copy, "fact_*/year=2023/month=[13]") == other_partition_files
    prices = copy.read(schemas.FACT_ITEMS).select("order_id", "price")
    assert rows_of(prices) == [("o1", 10), ("o1", 20), ("o2", 7), ("o6", 50)]
    assert rows_of(copy.read(schemas.DIM_PRODUCT))[:2] == rows_of(
        loaded.read(schemas.DIM_PRODUCT)
    )
    assert read_quarantine_reasons(copy, ITEMS) == [("o3", "untranslated_product")]
    validate_constraints(spark, copy.read_all(STAR), STAR)


def test_saved_warehouse_is_queryable_in_new_session(spark, loaded):
    files_before = files(loaded)
    reopened = Database(spark.newSession(), loaded.location)
    assert {
        name: rows_of(run_query(reopened, "reopened", sql))
        for name, sql in QUERIES.items()
    } == {
        "monthly_revenue": [(2023, 1, 77), (2023, 2, 33)],
        "top_categories": [("livros", 70), ("toys", 40)],
        "retention": [(3, 1, pytest.approx(1 / 3))],
        "regional_sales": [
            (2023, 1, "AA", "books", 1, 1, 20, 20),
            (2023, 1, "AA", "toys", 2, 1, 40, 40),
        ],
    }
    assert files(loaded) == files_before


def test_publish_reports_uses_saved_warehouse_without_feeds(spark, loaded, tmp_path):
    lines = publish_reports(
        spark, str(tmp_path / "no feeds"), warehouse_dir=loaded.location
    )
    assert ("top_categories.csv", 2, "livros,70.00") in rows_of(lines)


def test_reset_warehouse_replaces_stale_files_and_registers_tables(
    spark, feeds, database
):
    database.save("fact_payments", feeds[PAYMENTS])
    reset_warehouse(database, "shop")
    spark.sql("DROP DATABASE shop CASCADE")
    reset_warehouse(Database(spark.newSession(), database.location), "shop")
    for table in STAR:
        assert spark.table(f"shop.{table.name}").isEmpty()
        assert spark.read.parquet(database.path(table.name)).schema == table.schema


def test_resumed_load_matches_uninterrupted_load(spark, feeds, loaded, database):
    def stop_after_orders(table):
        if table is schemas.FACT_ORDERS:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_resumably(feeds, database, "monday", stop_after_orders)
    assert not LoadJournal(database, "monday").has(FINISHED)
    database.write_table(schemas.FACT_ITEMS, loaded.read(schemas.FACT_ITEMS).limit(1))
    customer_files_before = set(Path(database.path("dim_customer")).iterdir())

    written_tables = []
    load_resumably(
        feeds, Database(spark, database.location), "monday", written_tables.append
    )
    assert set(written_tables) == {
        schemas.FACT_ITEMS,
        schemas.FACT_PAYMENTS,
        schemas.FACT_REVIEWS,
    }
    assert set(Path(database.path("dim_customer")).iterdir()) == customer_files_before
    assert LoadJournal(database, "monday").has(FINISHED)
    assert read_star_tables(database) == read_star_tables(loaded)


def test_append_inserts_only_new_rows(spark, feeds, loaded, database):
    append_delivery(feeds, database)
    assert read_star_tables(database) == read_star_tables(loaded)

    new_rows = {
        CUSTOMERS: "c9,u9,,,",
        schemas.PRODUCTS: "p4,toys,,,,,,,",
        ORDERS: f"o7,c4,invoiced,{ORDER_TIMESTAMPS_CSV}",
        ITEMS: "o7,1,p4,s1,2023-04-09 10:00:00,1.00,0.00",
        PAYMENTS: "o7,1,cash,1,1.00\no7,2,cash,1,2.00\no7,2,cash,1,3.00",
    }
    for _ in range(2):
        append_delivery(create_feed_dfs(spark, build_small_shop(new_rows)), database)
    changes = table_changes(loaded.read_all(STAR), database.read_all(STAR))
    assert rows_of(changes.filter("rows_added > 0 OR rows_changed > 0")) == [
        ("dim_customer", 1, 5, 5, 0),
        ("dim_date", 2, 11, 20230409, 0),
        ("dim_payment_type", 1, 4, 4, 0),
        ("dim_product", 1, 3, 3, 0),
        ("fact_order_items", 1, 5, None, 0),
        ("fact_orders", 2, 7, None, 0),
        ("fact_payments", 1, 6, None, 0),
    ]
    assert read_quarantine_reasons(database, PAYMENTS) == [("o7", "repeated_key")] * 2
    assert read_quarantine_reasons(database, ORDERS) == []
    validate_constraints(spark, database.read_all(STAR), STAR)


@pytest.mark.parametrize(
    "deliveries",
    [
        [[CUSTOMERS, REVIEWS]],
        [[CUSTOMERS], [REVIEWS]],
        [[REVIEWS], [REVIEWS], [CUSTOMERS]],
    ],
    ids=["together", "customer first", "reviews first"],
)
def test_append_reconciles_with_late_customer_and_conflicting_review(
    spark, copy, deliveries
):
    timestamps = "2023-01-31 10:00:00,2023-02-01 10:00:00"
    new_rows = {
        CUSTOMERS: "c9,u9,,,",
        REVIEWS: f"r1,o1,5,,only the text differs,{timestamps}\nr6,o6,4,,,{timestamps}",
    }
    for delivery in deliveries:
        append_delivery(
            {
                feed: create_df(spark, feed, parse_csv_rows(feed, new_rows[feed]))
                for feed in delivery
            },
            copy,
        )

    assert read_quarantine_reasons(copy, ORDERS) == []
    assert read_quarantine_reasons(copy, REVIEWS) == [("r1", "repeated_key")]
    assert rows_of(copy.read(schemas.FACT_REVIEWS).select("review_id", "order_id")) == [
        ("r1", "o1"),
        ("r6", "o6"),
    ]
    report = reconciliation(create_feed_dfs(spark, build_small_shop(new_rows)), copy)
    assert report.filter("unexplained_rows <> 0 OR unexplained_amount <> 0").isEmpty()


def test_partial_first_delivery_creates_all_tables(feeds, database):
    append_delivery(
        {CUSTOMERS: feeds[CUSTOMERS], ORDERS: feeds[ORDERS].limit(0)}, database
    )
    assert {
        table: len(rows) for table, rows in read_star_tables(database).items() if rows
    } == {schemas.DIM_CUSTOMER: 4}


def test_delivery_with_null_ids_is_rejected_before_writing(spark, database):
    with pytest.raises(ConstraintError, match="feed_customers.customer_id required"):
        append_delivery(
            create_feed_dfs(spark, build_small_shop({CUSTOMERS: ",u9,,,"})), database
        )
    assert not Path(database.location).exists()


def test_rejected_feed_leaves_staging_table_unchanged(spark, feeds, database):
    assert all(row.accepted for row in stage_valid_feeds(feeds, database).collect())
    invalid_shop = build_small_shop(
        {CUSTOMERS: "c5,,,,much too long", REVIEWS: "r2,o1,5,,,2023-02-30 10:00:00,n/a"}
    )
    report = stage_valid_feeds(create_feed_dfs(spark, invalid_shop), database)
    assert rows_of(report.filter("NOT accepted")) == [
        ("feed_customers", 6, 1, 1, 0, False, 5),
        ("feed_reviews", 2, 0, 0, 1, False, 1),
    ]


def test_each_landing_line_is_staged_or_quarantined_exactly_once(spark, database):
    # Synthetic input with one valid record and several invalid ones.
    texts = [
        "header",
        '"o1",1,"gift, card",2,3.5',
        "",
        'o1,1,"cash,1,1',
        ",1,cash,1,x",
        "o1,1,cash,1,1.234",
    ]
    lines = create_df(
        spark,
        schemas.LANDING_LINES,
        [("a.csv", n, PAYMENTS.name, text) for n, text in enumerate(texts, 1)],
    )
    for _ in range(2):
        stage_lines(lines, database)
    assert rows_of(database.read(staging_table(PAYMENTS))) == [
        ("o1", 1, "gift, card", 2, Decimal("3.50"))
    ]
    rejected = database.read(quarantine_table(schemas.LANDING_LINES)).select(
        "line_no", "line_text", "reason"
    )
    assert rows_of(rejected) == list(
        zip(
            range(3, 7),
            texts[2:],
            ["blank", "malformed", "missing_value", "bad_number"],
        )
    )


def test_ledger_defers_unmatched_payments_and_counts_each_once(feeds, database):
    ledger = RevenueLedger(database)
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    assert (
        rows_of(
            ledger.apply(1, payments=feeds[PAYMENTS].filter("payment_sequential = 1"))
        )
        == []
    )
    ledger.apply(2, orders=feeds[ORDERS].filter("order_id = 'o1'"))
    for _ in range(2):
        RevenueLedger(database).apply(
            3, feeds[ORDERS].filter("order_id < 'o6'"), feeds[PAYMENTS]
        )
    assert rows_of(ledger.history()) == [
        (2, january, 1, 20, 20),
        (3, january, 3, 77, 57),
        (3, february, 1, 33, 33),
    ]


def test_versioned_facts_reference_dimension_version_at_purchase_time(spark, database):
    shop = build_small_shop(
        {
            CUSTOMERS: "c4,u4,00125,Cora,CC",
            ORDERS: "o7,c4,INVOICED ,01/04/2023 10:00:00,,,,2023-04-09 00:00:00 or so",
            schemas.CUSTOMER_UPDATES: """
                1,c1,u1,123, ÁLBA,aa,2023-01-01 09:00:00,2023-01-01 09:00:00
                2,c1,u1,00125,Brea,BB,2023-02-01 00:00:00,2023-06-01 00:00:00
            """,
            schemas.SELLER_SNAPSHOTS: "s1,00800,Cora,CC,2023-01-15\ns1,00900,Alba,AA,2023-02-01",
            schemas.ORDER_UPDATES: """
                1,o3,c2,delivered,2023-02-07 08:00:00,2023-02-07 08:00:00
                2,o7,c4,invoiced,2023-04-02 08:00:00,2023-04-02 08:00:00
                3,o1,c1,invoiced,2023-01-02 10:00:00,2023-03-01 00:00:00
                4,o8,c1,processing,2025-01-02 10:00:00,2025-01-02 10:00:00
                5,o8,c1,invoiced,2025-01-03 10:00:00,2025-01-03 10:00:00
            """,
        }
    )
    star = rebuild_versioned(
        {table: create_df(spark, table, shop[table]) for table in INPUTS}, database
    )

    customers = star[schemas.DIM_CUSTOMER_VERSION].withColumnRenamed(
        "customer_key", "customer_version_key"
    )
    orders = star[schemas.VERSIONED_ORDERS].join(customers, "customer_version_key")
    assert rows_of(
        orders.select(
            "order_id", "version", "city", "order_status", "delivered_customer_date_key"
        )
    ) == [
        ("o1", 1, "alba", "delivered", 20230105),
        ("o2", 2, "brea", "canceled", None),
        ("o3", 1, "alba", "delivered", 20230207),
        ("o4", 1, None, "processing", None),
        ("o5", 1, None, "processing", None),
        ("o7", 1, "brea", "invoiced", None),
    ]
    sellers = star[schemas.DIM_SELLER_VERSION].withColumnRenamed(
        "seller_key", "seller_version_key"
    )
    items = star[schemas.VERSIONED_ITEMS].join(sellers, "seller_version_key")
    expected_states = [
        ("o1", "CC"),
        ("o1", "CC"),
        ("o2", "AA"),
        ("o3", "CC"),
        ("o6", "AA"),
    ]
    assert rows_of(items.select("order_id", "state")) == expected_states
    assert read_quarantine_reasons(database, ORDERS) == [("o6", "unknown_customer")]
    log_only_order = (
        "o8",
        "c1",
        "invoiced",
        "2025-01-02 10:00:00",
        "2025-01-03 10:00:00",
        None,
        None,
        None,
    )
    assert rows_of(star[schemas.HELD_ORDERS]) == [log_only_order]

    metrics = metrics_from_warehouse(database.read_all(STAR))
    assert metrics.categories.collect() == [
        ("livros", 70),
        ("toys", 40),
        ("uncategorised", 40),
    ]
    assert metrics.retention.collect() == [(4, 1, 0.25)]


def test_versioned_load_of_edge_cases_reconciles_and_assigns_correct_versions(
    spark, source_dirs, database
):
    inputs = read_feeds(spark, source_dirs["odd"], INPUTS)
    star = rebuild_versioned(inputs, database)
    assert (
        reconciliation(inputs, database)
        .filter("unexplained_rows <> 0 OR unexplained_amount <> 0")
        .isEmpty()
    )

    versions = {
        row.customer_key: row for row in star[schemas.DIM_CUSTOMER_VERSION].collect()
    }
    orders = (
        star[schemas.VERSIONED_ORDERS]
        .join(get_purchases(inputs[ORDERS]), "order_id")
        .collect()
    )
    assert any(versions[order.customer_version_key].version > 1 for order in orders)
    for order in orders:
        version = versions[order.customer_version_key]
        assert version.customer_id == order.customer_id
        assert version.version == 1 or version.valid_from <= order.purchased_at
        assert version.is_current or order.purchased_at < version.valid_to
