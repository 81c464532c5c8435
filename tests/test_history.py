"""Tests that merges are idempotent and independent of how the change log is batched."""

from __future__ import annotations

from ordermart import schemas
from ordermart.history.customers import CurrentCustomers, batch_by_received_at
from ordermart.history.jobs import late_arriving_customers
from ordermart.history.orders import CurrentOrders
from ordermart.sources.database import Database
from tests.helpers import create_df, sort_rows, rows_of
from tests.shops import generate_edge_case_shop, parse_csv_rows, build_small_shop

SHOP = generate_edge_case_shop()


def test_customer_merge_is_idempotent_and_order_independent(spark):
    updates = SHOP[schemas.CUSTOMER_UPDATES]
    single_batch = CurrentCustomers(Database(spark))
    incremental = CurrentCustomers(Database(spark))
    for dimension in (single_batch, incremental):
        dimension.add_accounts(
            create_df(spark, schemas.CUSTOMERS, SHOP[schemas.CUSTOMERS])
        )
    single_batch.merge(create_df(spark, schemas.CUSTOMER_UPDATES, updates))

    for start in (2, 0, 1, 2):
        keys_before = set(
            incremental.read().select("customer_key", "customer_id").collect()
        )
        incremental.merge(create_df(spark, schemas.CUSTOMER_UPDATES, updates[start::3]))
        assert keys_before <= set(
            incremental.read().select("customer_key", "customer_id").collect()
        )
    assert rows_of(incremental.read().drop("customer_key")) == rows_of(
        single_batch.read().drop("customer_key")
    )


def test_batch_by_received_at_returns_all_updates_in_order(spark):
    updates = SHOP[schemas.CUSTOMER_UPDATES]
    batches = [
        batch.collect()
        for batch in batch_by_received_at(
            create_df(spark, schemas.CUSTOMER_UPDATES, updates), 3
        )
    ]
    assert sort_rows(tuple(row) for batch in batches for row in batch) == sort_rows(
        updates
    )
    for earlier, later in zip(batches, batches[1:]):
        assert max(row.received_at for row in earlier) < min(
            row.received_at for row in later
        )


def test_late_arriving_customer_reuses_placeholder_key(spark, database):
    shop = build_small_shop()
    dimension = CurrentCustomers(database)
    dimension.add_accounts(create_df(spark, schemas.CUSTOMERS, shop[schemas.CUSTOMERS]))
    dimension.add_placeholders(create_df(spark, schemas.ORDERS, shop[schemas.ORDERS]))
    assert rows_of(dimension.placeholders().select("customer_key", "customer_id")) == [
        (5, "c9")
    ]

    late_updates = parse_csv_rows(
        schemas.CUSTOMER_UPDATES,
        "1,c9,u9,,Cora,CC,2023-03-02 00:00:00,2023-03-02 00:00:00",
    )
    dimension.merge(create_df(spark, schemas.CUSTOMER_UPDATES, late_updates))
    assert [row[:6] for row in rows_of(dimension.placeholders())] == [
        (5, "c9", "u9", None, "Cora", "CC")
    ]
    assert rows_of(dimension.read())[-1][:6] == (5, "c9", "u9", None, "Cora", "CC")


def test_rerun_still_reports_resolved_placeholders(spark, source_dirs, database):
    first, second = (
        rows_of(late_arriving_customers(spark, source_dirs["odd"], database.location))
        for _ in range(2)
    )
    assert first == second
    assert {still_unknown for *_, still_unknown, _ in first} == {True, False}


def test_status_merge_is_idempotent_and_order_independent(spark):
    updates = SHOP[schemas.ORDER_UPDATES]
    single_batch = CurrentOrders(Database(spark))
    incremental = CurrentOrders(Database(spark))
    for table in (single_batch, incremental):
        table.add_export(create_df(spark, schemas.ORDERS, SHOP[schemas.ORDERS]))
    single_batch.merge(create_df(spark, schemas.ORDER_UPDATES, updates))
    for start in (2, 0, 1, 2):
        incremental.merge(create_df(spark, schemas.ORDER_UPDATES, updates[start::3]))
    assert rows_of(incremental.read()) == rows_of(single_batch.read())
