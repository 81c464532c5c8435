"""Current-state orders table, maintained from the status change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, struct, when

from ordermart.functions.times import date_key
from ordermart.operators.joins import filter_new_rows
from ordermart.sources.batches import KeyedTable
from ordermart.sources.database import Database
from ordermart.transforms.orders import deduplicate_orders


class CurrentOrders:
    """A persisted table of each order's current status and delivery date.

    Each row stores metadata about the updates applied to it, so merges are idempotent and updates can
    arrive out of order.
    """

    SCHEMA = """
        order_id string, customer_id string, order_status string, delivered_date_key int, exported boolean,
        last_changed_at timestamp_ntz, last_update_id long, logged_delivery_at timestamp_ntz
    """

    def __init__(self, database: Database):
        self.table = KeyedTable(
            database, "orders_current", self.SCHEMA, key=["order_id"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def add_export(self, orders: DataFrame) -> None:
        """Insert exported orders that are not already in the table."""
        existing = self.read()
        new_orders = filter_new_rows(deduplicate_orders(orders), existing, ["order_id"])
        inserts = new_orders.withColumns(
            {"delivered_date_key": date_key("delivery_day"), "exported": lit(True)}
        )
        self.table.upsert(
            inserts.unionByName(existing.limit(0), allowMissingColumns=True)
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert status updates, keeping each order's latest status and earliest logged delivery date."""
        changes = updates.select(
            "order_id",
            "customer_id",
            "order_status",
            col("changed_at").alias("last_changed_at"),
            col("update_id").alias("last_update_id"),
            status_entered_at("delivered").alias("logged_delivery_at"),
        )
        affected_orders = self.read().join(
            updates.select("order_id").distinct(), "order_id", "left_semi"
        )
        grouped_by_order = changes.unionByName(
            affected_orders, allowMissingColumns=True
        ).groupBy("order_id")
        latest = F.max(
            struct("last_changed_at", "last_update_id", "order_status", "customer_id")
        )
        delivered_at = F.min("logged_delivery_at")
        exported_customer_id = F.max(when(col("exported"), col("customer_id")))
        merged = grouped_by_order.agg(
            coalesce(exported_customer_id, latest["customer_id"]).alias("customer_id"),
            coalesce(
                date_key(delivered_at.cast("date")), F.max("delivered_date_key")
            ).alias("delivered_date_key"),
            (count_if("exported") > 0).alias("exported"),
            delivered_at.alias("logged_delivery_at"),
            *(
                latest[name].alias(name)
                for name in ("order_status", "last_changed_at", "last_update_id")
            ),
        )
        self.table.upsert(merged)


def status_entered_at(*statuses: str) -> Column:
    """Return ``changed_at`` if the update's status is one of ``statuses``, otherwise null."""
    return when(col("order_status").isin(*statuses), col("changed_at"))


def merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each order after a merge with its ``action``: inserted, updated or unchanged."""
    state = struct("order_status", "delivered_date_key")
    joined = after.join(
        before.select("order_id", state.alias("before")), "order_id", "left"
    )
    action = (
        when(isnull("before"), "inserted")
        .when(state == col("before"), "unchanged")
        .otherwise("updated")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_status",
        "delivered_date_key",
        action.alias("action"),
    )
