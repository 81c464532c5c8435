"""Incremental aggregation of monthly revenue from batches of orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit

from ordermart.functions.money import TOTAL, coalesce_zero
from ordermart.functions.times import month_start
from ordermart.operators.joins import filter_new_rows
from ordermart.operators.relational import filter_not_null
from ordermart.schemas import ORDERS, PAYMENTS
from ordermart.session import run_concurrently
from ordermart.sources.batches import BatchTable, RunningTotals
from ordermart.sources.database import Database
from ordermart.sources.inputs import empty_dataframe
from ordermart.sources.scratch import materialize, temporary_results
from ordermart.transforms.orders import get_purchases
from ordermart.transforms.payments import deduplicate_payments


class RevenueLedger:
    """Revenue by purchase month. Each payment is counted once, as soon as both it and its order have arrived."""

    def __init__(self, database: Database):
        self.spark = database.spark
        measures_ddl = "payment_count long, total_revenue decimal(28,2)"
        self.orders = BatchTable(
            database, "ledger_orders", "order_id string, month date"
        )
        self.payments = BatchTable(
            database,
            "ledger_payments",
            "order_id string, payment_sequential int, payment_value decimal(18,2)",
        )
        self.waiting = BatchTable(
            database, "ledger_waiting", f"order_id string, {measures_ddl}"
        )
        self.revenue = RunningTotals(
            database, "ledger_revenue", f"month date, {measures_ddl}", key=["month"]
        )

    def apply(
        self,
        batch_id: int,
        orders: DataFrame | None = None,
        payments: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a batch and return the updated revenue. Batch ids must increase; the latest may be rerun."""
        orders = (
            empty_dataframe(self.spark, ORDERS.schema) if orders is None else orders
        )
        payments = (
            empty_dataframe(self.spark, PAYMENTS.schema)
            if payments is None
            else payments
        )
        incoming_dfs = {
            self.orders: get_purchases(orders).select(
                "order_id", month_start("purchase_day").alias("month")
            ),
            self.payments: deduplicate_payments(payments),
        }

        def write_new_rows(table: BatchTable) -> DataFrame:
            key = ORDERS.key if table is self.orders else PAYMENTS.key
            return table.write(
                batch_id,
                filter_new_rows(
                    incoming_dfs[table], table.all_rows(before=batch_id), key
                ),
            )

        new_payments = run_concurrently(self.spark, write_new_rows, incoming_dfs)[
            self.payments
        ]
        with temporary_results(self.spark):
            pending_df = materialize(self._due(batch_id, new_payments))
            self.waiting.write(batch_id, pending_df.filter(isnull("month")))
            return self.revenue.add(
                batch_id, filter_not_null(pending_df, "month").drop("order_id")
            )

    def history(self) -> DataFrame:
        """Return the revenue snapshot for each ``delivery``, with its ``revenue_change`` from the previous one."""
        snapshots = self.revenue.snapshots.all_rows()
        previous_revenue = lag("total_revenue").over(
            Window.partitionBy("month").orderBy("batch")
        )
        return snapshots.select(
            col("batch").cast("int").alias("delivery"),
            "month",
            "payment_count",
            "total_revenue",
            (col("total_revenue") - coalesce_zero(previous_revenue))
            .cast(TOTAL)
            .alias("revenue_change"),
        )

    def _due(self, batch_id: int, new_payments: DataFrame) -> DataFrame:
        """Aggregate uncounted payments per order, adding the order's ``month`` if it has arrived."""
        increments_df = new_payments.select("order_id", lit(1), "payment_value")
        per_order = (
            self.waiting.last_batch(before=batch_id)
            .union(increments_df)
            .groupBy("order_id")
        )
        pending_df = per_order.agg(
            *(F.sum(name).alias(name) for name in ("payment_count", "total_revenue"))
        )
        matched_orders = (
            self.orders.all_rows(before=batch_id + 1)
            .drop("batch")
            .join(pending_df, "order_id", "left_semi")
        )
        return pending_df.join(matched_orders, "order_id", "left")
