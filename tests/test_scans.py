"""Test how many times each load scans its feeds and the warehouse tables. All test data is synthetic."""

from __future__ import annotations

import shutil

import pytest

from ordermart import schemas
from ordermart.plans.append_load import append_delivery
from ordermart.plans.month_load import reload_month
from ordermart.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    quarantine_table,
)
from ordermart.sources.database import Database
from ordermart.sources.scratch import materialize
from ordermart.warehouse.audit import (
    ConstraintError,
    validate_required_values,
    find_violations,
)
from ordermart.warehouse.star import load_tables, save_table
from tests.helpers import create_feed_dfs, create_df, rows_of, track_scanned_rows
from tests.shops import parse_csv_rows, build_small_shop

ROW_COUNT = 20_000
FEBRUARY_TIMESTAMP = "2023-02-03 10:00:00"


@pytest.fixture(scope="module")
def feeds(spark):
    """Return the small shop feeds plus an item with a null timestamp and enough May items to dominate scan counts."""
    feed_dfs = create_feed_dfs(
        spark, build_small_shop({ITEMS: "o2,9,p1,s1,,1.00,0.00"})
    )
    bulk_exprs = (
        "'bulk'",
        "int(id)",
        "'p1'",
        "'s1'",
        "'2023-05-05 10:00:00'",
        "1.00",
        "0.00",
    )
    feed_dfs[ITEMS] = feed_dfs[ITEMS].union(
        spark.range(ROW_COUNT).selectExpr(*bulk_exprs)
    )
    return {feed: materialize(df.coalesce(1)) for feed, df in feed_dfs.items()}


@pytest.fixture(scope="module")
def loaded(spark, feeds) -> Database:
    warehouse = Database(spark)
    load_tables(feeds, warehouse, *schemas.STAR)
    return warehouse


@pytest.fixture
def copy(loaded, database) -> Database:
    shutil.copytree(loaded.location, database.location)
    return database


def count_passes(rows_per_stage: list[int]) -> int:
    return round(sum(rows_per_stage) / ROW_COUNT)


def test_reload_scans_other_months_once_in_feed_and_once_in_warehouse(
    spark, feeds, loaded, copy
):
    with track_scanned_rows(spark) as rows_per_stage:
        reload_month(feeds, copy, 2023, 2)
    assert count_passes(rows_per_stage) == 2
    for table in (*schemas.DATED_FACTS, quarantine_table(ITEMS)):
        assert rows_of(copy.read(table)) == rows_of(loaded.read(table))


def test_reload_fails_on_primary_key_conflicts_with_other_months(spark, copy):
    conflicts = {
        ORDERS: f"o1,c1,invoiced,{FEBRUARY_TIMESTAMP},{FEBRUARY_TIMESTAMP},,,{FEBRUARY_TIMESTAMP}\n,c1,invoiced,,,,,",
        ITEMS: f"bulk,7,p1,s1,{FEBRUARY_TIMESTAMP},1.00,0.00\n" * 2,
    }
    shop = build_small_shop(conflicts) | {
        REVIEWS: [("r1", "o3", 5, None, None, FEBRUARY_TIMESTAMP, FEBRUARY_TIMESTAMP)]
    }
    with pytest.raises(ConstraintError) as exc_info:
        reload_month(create_feed_dfs(spark, shop), copy, 2023, 2)
    assert str(exc_info.value).splitlines() == [
        "fact_order_items.order_id, order_item_id primary_key: 2 rows",
        "fact_orders.order_id primary_key: 2 rows",
        "fact_reviews.review_id primary_key: 2 rows",
    ]


def test_audit_scans_fact_once_for_primary_key_and_once_for_all_foreign_keys(
    spark, loaded
):
    with track_scanned_rows(spark) as rows_per_stage:
        assert (
            rows_of(find_violations(loaded.read_all(schemas.STAR), schemas.FACT_ITEMS))
            == []
        )
    assert count_passes(rows_per_stage) == 2


def test_required_value_check_skips_files_without_nulls(spark, feeds):
    with track_scanned_rows(spark) as rows_per_stage:
        validate_required_values(feeds)
    assert sum(rows_per_stage) == 0


def test_audit_checks_each_foreign_key_against_its_parent_table(spark, loaded):
    date_key, customer_key = 20230101, 1
    orders = [
        ("fine", customer_key, "new", date_key, date_key, None, None, date_key),
        *[
            (
                "swapped",
                date_key,
                "new",
                date_key,
                customer_key,
                customer_key,
                None,
                date_key,
            )
        ]
        * 2,
        (None, None, "new", date_key, date_key, customer_key, None, date_key),
    ]
    star = loaded.read_all(schemas.STAR) | {
        schemas.FACT_ORDERS: materialize(create_df(spark, schemas.FACT_ORDERS, orders))
    }
    assert rows_of(find_violations(star, schemas.FACT_ORDERS).drop("table_name")) == [
        ("approved_date_key", "foreign_key", 2),
        ("customer_key", "foreign_key", 2),
        ("customer_key", "required", 1),
        ("delivered_carrier_date_key", "foreign_key", 3),
        ("order_id", "primary_key", 2),
        ("order_id", "required", 1),
    ]


def test_quarantine_is_written_after_fact_write_populates_cache(
    spark, feeds, loaded, database, monkeypatch
):
    write_table, events = database.write_table, []

    def write_table_spy(table, *args):
        events.append(f"start {table.name}")
        written_df = write_table(table, *args)
        events.append(f"end {table.name}")
        return written_df

    monkeypatch.setattr(database, "write_table", write_table_spy)
    saved = save_table(
        schemas.FACT_ITEMS, feeds | loaded.read_all(schemas.DIMENSIONS), database
    )
    assert events[:3] == [
        "start fact_order_items",
        "end fact_order_items",
        "start rejected_order_items",
    ]
    for table in (schemas.FACT_ITEMS, quarantine_table(ITEMS)):
        assert rows_of(saved[table]) == rows_of(loaded.read(table))


@pytest.mark.parametrize(
    ("rejected", "expected"), [("", 4), ("o9,1,cash,1,1.00\no9,1,cash,1,2.00", 6)]
)
def test_append_does_not_rescan_rows_after_matching_existing_rows(
    spark, database, rejected, expected
):
    """Expect one fact table scan and three delivery scans (types, keys, full rows), plus two if there are rejects."""
    bulk_df = spark.range(ROW_COUNT).selectExpr(
        "'bulk'", "int(id)", "'cash'", "1", "1.00"
    )
    delivery = {
        PAYMENTS: materialize(
            create_df(spark, PAYMENTS, parse_csv_rows(PAYMENTS, rejected)).union(
                bulk_df
            )
        )
    }
    append_delivery(delivery, database)
    with track_scanned_rows(spark) as rows_per_stage:
        tables = append_delivery(delivery, database)
    assert tables[schemas.FACT_PAYMENTS].count() == ROW_COUNT
    assert count_passes(rows_per_stage) == expected


def test_append_distinguishes_duplicates_from_conflicts_for_repeated_and_null_keys(
    spark, database
):
    def build_orders(*rows: str) -> list[tuple]:
        return parse_csv_rows(
            ORDERS,
            "\n".join(
                f"{row},{FEBRUARY_TIMESTAMP},{FEBRUARY_TIMESTAMP},,,{FEBRUARY_TIMESTAMP}"
                for row in rows
            ),
        )

    initial = {
        CUSTOMERS: parse_csv_rows(CUSTOMERS, "c1,u1,,,"),
        ORDERS: build_orders(
            "once,c1,a", "twice,c1,a", "twice,c1,b", "held,c2,a", ",c2,a", ",c2,b"
        ),
    }
    load_tables(
        create_feed_dfs(spark, initial),
        database,
        schemas.DIM_CUSTOMER,
        schemas.FACT_ORDERS,
    )
    resent = build_orders(
        "once,c1,a",
        "once,c1,b",
        "twice,c1,b",
        "twice,c1,c",
        "new,c1,a",
        "rival,c1,a",
        "rival,c1,b",
    )
    incremental = {
        CUSTOMERS: parse_csv_rows(CUSTOMERS, "c1,u1,,,\nc2,u2,,,") * 2,
        ORDERS: resent * 2,
    }
    for delivery in (incremental, incremental, {CUSTOMERS: [], ORDERS: []}):
        tables = append_delivery(create_feed_dfs(spark, delivery), database)
        assert rows_of(
            tables[schemas.DIM_CUSTOMER].select("customer_key", "customer_id")
        ) == [(1, "c1"), (2, "c2")]
        accepted_df = tables[schemas.FACT_ORDERS].select("order_id", "order_status")
        assert rows_of(accepted_df) == [
            ("held", "a"),
            ("new", "a"),
            ("once", "a"),
            ("twice", "a"),
            ("twice", "b"),
        ]
        rejected_df = database.read(quarantine_table(ORDERS)).select(
            "order_id", "order_status", "reason"
        )
        conflicts = [
            (None, "a"),
            (None, "b"),
            ("once", "b"),
            ("rival", "a"),
            ("rival", "b"),
            ("twice", "c"),
        ]
        assert rows_of(rejected_df) == [
            (*conflict, "repeated_key") for conflict in conflicts
        ]
