"""Streaming ingestion of CSV deliveries into the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.relational import union_all
from ordermart.plans.append_load import MISSING_PARENT_REASONS, append_delivery
from ordermart.schemas import (
    FACT_FEEDS,
    FEEDS,
    LANDING_LINES,
    STAR,
    Table,
    quarantine_table,
)
from ordermart.sources import landing
from ordermart.sources.batches import BatchTable
from ordermart.sources.database import Database
from ordermart.streaming.runtime import for_each_batch, start_stream
from ordermart.warehouse.totals import table_totals


class StreamingWarehouse:
    """Appends micro-batches of raw lines from any of the eight feeds to a warehouse.

    A row whose customer, product, seller or order hasn't arrived is quarantined, and retried only when a
    batch contains one of those parent entities. Loads are idempotent: replaying a batch adds no duplicates.
    """

    def __init__(self, warehouse: Database):
        self.warehouse = warehouse
        self.bad_lines = BatchTable(
            warehouse, "rejected_stream_lines", quarantine_table(LANDING_LINES).schema
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        self.warehouse.create_missing(STAR)
        writer = for_each_batch(landing.classify_lines(lines, FEEDS), self._load)
        return start_stream(writer, self.warehouse, "live_warehouse", interval)

    def held(self, feed: Table) -> DataFrame:
        """Return a fact feed's quarantined rows that are waiting for a late-arriving parent record."""
        return self.warehouse.read_or_empty(quarantine_table(feed)).filter(
            col("reason").isin(*MISSING_PARENT_REASONS)
        )

    def totals(self) -> DataFrame:
        """Return totals per table, counting rows with a missing parent in ``held_count``, not ``rejected_count``."""
        held_counts = union_all(
            self.held(feed).agg(
                lit(fact.name).alias("table_name"), count("*").alias("held_count")
            )
            for fact, feed in FACT_FEEDS.items()
        )
        totals = (
            table_totals(self.warehouse)
            .join(held_counts, "table_name", "left")
            .fillna({"held_count": 0})
        )
        return totals.withColumn(
            "rejected_count", col("rejected_count") - col("held_count")
        )

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        self.bad_lines.write(batch_id, landing.rejected_lines(lines))
        if (
            accepted_feeds := lines.filter("outcome = 'accepted'")
            .agg(collect_set("feed"))
            .first()[0]
        ):
            delivery = {
                feed: landing.accepted_rows(lines, feed)
                for feed in FEEDS
                if feed.name in accepted_feeds
            }
            append_delivery(delivery, self.warehouse, needs_order=True)
