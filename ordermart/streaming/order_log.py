"""Tables maintained from the stream of order status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.times import add_days, hour_start
from ordermart.history.orders import status_entered_at
from ordermart.schemas import ORDER_UPDATES
from ordermart.sources.batches import BatchTable, KeyedTable, RunningTotals
from ordermart.sources.database import Database
from ordermart.streaming.combiners import deduplicate_stream
from ordermart.streaming.runtime import for_each_batch, start_stream

MILESTONE_STATUSES = ("invoiced", "shipped", "delivered", "canceled")
CLOSING_STATUSES = ("shipped", "delivered", "canceled")


class StreamingOrderStatus:
    """Tracks each order's latest status and when it first reached each milestone."""

    SCHEMA = """
        order_id string, order_status string, last_changed_at timestamp_ntz, invoiced_at timestamp_ntz,
        shipped_at timestamp_ntz, delivered_at timestamp_ntz, canceled_at timestamp_ntz, update_count long
    """

    def __init__(self, database: Database):
        self.database = database
        self.orders = KeyedTable(
            database, "live_order_status", self.SCHEMA, key=["order_id"]
        )

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        per_order = deduplicate_stream(updates, ORDER_UPDATES.key).groupBy("order_id")
        order_states = per_order.agg(
            max_by("order_status", struct("changed_at", "update_id")).alias(
                "order_status"
            ),
            F.max("changed_at").alias("last_changed_at"),
            *(
                F.min(status_entered_at(status)).alias(f"{status}_at")
                for status in MILESTONE_STATUSES
            ),
            count("*").alias("update_count"),
        )
        writer = order_states.writeStream.outputMode("update").foreachBatch(
            self.orders.upsert
        )
        return start_stream(writer, self.database, "live_order_status", interval)

    def read(self) -> DataFrame:
        return self.orders.read()


class HourlyStatusCounts:
    """Counts status changes per event-time hour. Late events are counted and stored separately.

    Lateness is derived from each row's timestamps. A watermark would make it depend on micro-batch boundaries.
    """

    SCHEMA = "hour_start timestamp_ntz, order_status string, on_time_count long, late_count long"

    def __init__(self, database: Database, late_after_days: int = 1):
        self.database = database
        self.is_late = col("received_at") > add_days("changed_at", late_after_days)
        self.counts = RunningTotals(
            database,
            "live_status_counts",
            self.SCHEMA,
            key=["hour_start", "order_status"],
        )
        self.late_updates = BatchTable(
            database, "late_order_updates", ORDER_UPDATES.schema
        )

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = for_each_batch(
            deduplicate_stream(updates, ORDER_UPDATES.key), self._count
        )
        return start_stream(writer, self.database, "live_status_counts", interval)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late_updates.write(batch_id, batch_df.filter(self.is_late))
        increments = batch_df.select(
            hour_start("changed_at").alias("hour_start"),
            "order_status",
            (~self.is_late).cast("long").alias("on_time_count"),
            self.is_late.cast("long").alias("late_count"),
        )
        self.counts.add(batch_id, increments)


class OverdueShipments:
    """Alerts for orders that weren't shipped, delivered or canceled within ``days`` days of being invoiced.

    The clock is the maximum event time across all orders, so an order with no further updates can still become
    overdue. Until then it stays on a watch list, which holds only the last few days' open orders. An alert
    invalidated by a late update is retained with ``withdrawn`` set.
    """

    ORDER = "order_id string, deadline timestamp_ntz, closed_at timestamp_ntz"

    def __init__(self, database: Database, days: int = 5):
        self.database = database
        self.days = days
        self.clock = BatchTable(database, "shipment_clock", "now timestamp_ntz")
        self.watch_list = BatchTable(database, "shipment_watch_list", self.ORDER)
        self.alerts = KeyedTable(
            database,
            "shipment_alerts",
            f"{self.ORDER}, withdrawn boolean",
            key=["order_id"],
        )

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        order_states = updates.groupBy("order_id").agg(
            add_days(F.min(status_entered_at("invoiced")), self.days).alias("deadline"),
            F.min(status_entered_at(*CLOSING_STATUSES)).alias("closed_at"),
            F.max("changed_at").alias("now"),
        )
        writer = for_each_batch(order_states, self._assess, mode="update")
        return start_stream(writer, self.database, "shipment_alerts", interval)

    def read(self) -> DataFrame:
        """Return the active alerts, excluding withdrawn ones."""
        return self.alerts.read().filter("NOT withdrawn").drop("withdrawn")

    def _assess(self, batch_df: DataFrame, batch_id: int) -> None:
        event_times = self.clock.last_batch(before=batch_id).union(
            batch_df.select("now")
        )
        is_due = (
            col("deadline")
            < self.clock.write(
                batch_id, event_times.agg(F.max("now").alias("now"))
            ).scalar()
        )
        closed_on_time = coalesce(col("closed_at") <= col("deadline"), lit(False))

        updated_orders = batch_df.drop("now")
        unchanged_orders = self.watch_list.last_batch(before=batch_id).join(
            updated_orders, "order_id", "left_anti"
        )
        candidates = unchanged_orders.unionByName(
            updated_orders.filter(~closed_on_time)
        )
        self.watch_list.write(batch_id, candidates.filter(~is_due))

        active_alerts = (
            self.alerts.read(before=batch_id).filter("NOT withdrawn").select("order_id")
        )
        withdrawn = active_alerts.join(
            updated_orders.filter(closed_on_time), "order_id"
        )
        self.alerts.upsert(
            candidates.filter(is_due)
            .unionByName(withdrawn)
            .withColumn("withdrawn", closed_on_time),
            batch_id,
        )
