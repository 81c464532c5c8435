"""Test streaming jobs with incremental input, a restart after each delivery and one replayed micro-batch."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart import schemas
from ordermart.analytics.headline import metrics_from_warehouse
from ordermart.plans.full_load import build_warehouse
from ordermart.session import configured
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_feeds, read_input
from ordermart.sources.landing import (
    accepted_rows,
    classify_lines,
    stream_landing_folder,
)
from ordermart.streaming import jobs
from ordermart.streaming.order_log import HourlyStatusCounts, OverdueShipments
from ordermart.streaming.payments import REJECTED_LINES
from ordermart.streaming.runtime import await_streams
from ordermart.streaming.warehouse import StreamingWarehouse
from ordermart.warehouse.audit import validate_constraints
from tests import shops
from tests.helpers import rows_of

STREAMED_TABLES = {
    jobs.stream_landing_payments: [schemas.LANDING_LINES],
    jobs.stream_monthly_revenue: [schemas.ORDERS, schemas.PAYMENTS],
    jobs.stream_top_categories: [schemas.ITEMS],
    jobs.stream_retention: [schemas.ORDERS],
    jobs.stream_order_status: [schemas.ORDER_UPDATES],
    jobs.stream_hourly_status_counts: [schemas.ORDER_UPDATES],
    jobs.stream_overdue_shipments: [schemas.ORDER_UPDATES],
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def append_source_file(
    source_dir: Path, table: schemas.Table, rows: list[tuple]
) -> None:
    table_dir = source_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        shops.to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def remove_last_commit(database: Database) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash just after a batch wrote its output."""
    for commits_dir in Path(database.location).glob("_streams/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / file).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "first", [schemas.ORDERS, schemas.PAYMENTS], ids=lambda table: table.name
)
def test_orders_and_payments_join_regardless_of_arrival_order(
    spark, tmp_path, database, first
):
    shop = shops.build_small_shop()
    (second,) = {schemas.ORDERS, schemas.PAYMENTS} - {first}
    (tmp_path / f"{second.name}.parquet").mkdir()
    for table in (schemas.CUSTOMERS, first):
        append_source_file(tmp_path, table, shop[table])
    assert jobs.stream_monthly_revenue(
        spark, str(tmp_path), database.location
    ).isEmpty()
    append_source_file(tmp_path, second, shop[second])
    os.utime(tmp_path / f"{second.name}.parquet" / "part-0.parquet", (0, 0))
    revenue_df = jobs.stream_monthly_revenue(spark, str(tmp_path), database.location)
    assert revenue_df.collect() == [(2023, 1, 3, 77), (2023, 2, 1, 33)]


def test_overdue_alert_is_raised_on_timeout_and_withdrawn_by_late_update(
    spark, tmp_path, database
):
    def process_and_get_alerts(update: str) -> list[tuple]:
        append_source_file(
            tmp_path,
            schemas.ORDER_UPDATES,
            shops.parse_csv_rows(
                schemas.ORDER_UPDATES, f"{update},2025-02-01 00:00:00"
            ),
        )
        jobs.stream_overdue_shipments(spark, str(tmp_path), database.location)
        return rows_of(
            OverdueShipments(database).alerts.read().select("order_id", "withdrawn")
        )

    assert process_and_get_alerts("1,o1,c1,invoiced,2025-01-01 00:00:00") == []
    assert process_and_get_alerts("2,o2,c2,processing,2025-01-06 00:00:00") == []
    assert process_and_get_alerts("3,o3,c3,processing,2025-01-06 00:00:01") == [
        ("o1", False)
    ]
    assert process_and_get_alerts("4,o1,c1,shipped,2025-01-06 00:00:00") == [
        ("o1", True)
    ]


def test_late_updates_and_invalid_lines_are_quarantined(spark, source_dirs, database):
    shop = shops.generate_edge_case_shop()
    jobs.stream_hourly_status_counts(spark, source_dirs["odd"], database.location)
    late_rows = {
        row
        for row in shop[schemas.ORDER_UPDATES]
        if (row[-1] - row[-2]).total_seconds() > 86400
    }
    assert rows_of(
        HourlyStatusCounts(database).late_updates.all_rows().drop("batch")
    ) == sorted(late_rows)

    jobs.stream_landing_payments(spark, source_dirs["odd"], database.location)
    rejected_rows = database.read(REJECTED_LINES).collect()
    assert {row[:4] for row in rejected_rows} <= set(shop[schemas.LANDING_LINES])
    assert {"blank", "malformed", "bad_number"} <= {row.reason for row in rejected_rows}


def test_streaming_warehouse_buffers_rows_until_parent_rows_arrive(
    spark, tmp_path, database
):
    shop = shops.build_small_shop()
    landing_dir = tmp_path / "landing"

    def ingest_feeds(file_name: str, *feeds: schemas.Table) -> dict[str, tuple]:
        for feed in feeds:
            (landing_dir / feed.name).mkdir(parents=True, exist_ok=True)
            # The last line is intentionally malformed.
            lines = [*map(shops.csv_line, [feed.columns, *shop[feed]]), '"cut short']
            (landing_dir / feed.name / file_name).write_text("\n".join(lines))
        warehouse = StreamingWarehouse(database)
        await_streams(warehouse.start(stream_landing_folder(spark, str(landing_dir))))
        totals_df = warehouse.totals().filter("table_name LIKE 'fact%'")
        return {
            row.table_name.removeprefix("fact_"): (row.row_count, row.held_count)
            for row in totals_df.collect()
        }

    initial_counts = ingest_feeds(
        "first.csv", schemas.ITEMS, schemas.PAYMENTS, schemas.REVIEWS
    )
    assert initial_counts == {
        "orders": (0, 0),
        "order_items": (0, 5),
        "payments": (0, 5),
        "reviews": (0, 1),
    }
    expected_counts = {
        "orders": (5, 1),
        "order_items": (3, 1),
        "payments": (4, 1),
        "reviews": (1, 0),
    }
    assert ingest_feeds("second.csv", *schemas.FEEDS[:5]) == expected_counts
    remove_last_commit(database)
    assert (
        ingest_feeds("resent.csv", schemas.ORDERS, schemas.PAYMENTS) == expected_counts
    )

    star = database.read_all(schemas.STAR)
    validate_constraints(spark, star, schemas.STAR)
    assert metrics_from_warehouse(star).revenue.collect() == [
        (2023, 1, 77),
        (2023, 2, 33),
    ]
    assert StreamingWarehouse(database).bad_lines.all_rows().count() == 10


def test_header_is_skipped_and_malformed_lines_keep_file_and_line_number(
    spark, tmp_path, database
):
    feed_dir = tmp_path / "landing" / schemas.CUSTOMERS.name
    feed_dir.mkdir(parents=True)
    # Synthetic input: a quoted header, a renamed header after a byte order mark, and a malformed line.
    (feed_dir / "a.csv").write_bytes(
        b'"customer_id","customer_unique_id","zip","city","state"\r\nc1,u1,,,\r\nc2,u2\r\n'
    )
    (feed_dir / "b.csv").write_bytes(
        b"\xef\xbb\xbfaccount,person,zip,town,region\nc3,u3,,,AA\n"
    )
    warehouse = StreamingWarehouse(database)
    await_streams(warehouse.start(stream_landing_folder(spark, str(feed_dir.parent))))
    assert rows_of(
        database.read(schemas.DIM_CUSTOMER).select("customer_id", "state")
    ) == [("c1", None), ("c3", "AA")]
    assert rows_of(
        warehouse.bad_lines.all_rows().select("file_name", "line_no", "reason")
    ) == [("a.csv", 3, "malformed")]


def test_streaming_warehouse_matches_full_rebuild_except_rows_with_unknown_order(
    spark, source_dirs, database
):
    sample_dir = source_dirs["sample"]
    jobs.stream_warehouse_load(spark, sample_dir, database.location)
    lines_df = classify_lines(read_input(spark, sample_dir, schemas.LANDING_LINES))
    combined_feeds = {
        feed: df.union(accepted_rows(lines_df, feed))
        for feed, df in read_feeds(spark, sample_dir).items()
    }
    rebuilt = build_warehouse(spark, combined_feeds)

    for fact, feed in schemas.FACT_FEEDS.items():
        keys_df = database.read(fact).select(*fact.key)
        if fact in (schemas.FACT_ITEMS, schemas.FACT_PAYMENTS):
            pending_df = StreamingWarehouse(database).held(feed)
            keys_df = keys_df.union(
                pending_df.filter("reason = 'unknown_order'").select(*feed.key)
            )
        assert rows_of(keys_df) == rows_of(rebuilt[fact].select(*fact.key))
    assert rows_of(database.read(schemas.DIM_DATE)) == rows_of(
        rebuilt[schemas.DIM_DATE]
    )
