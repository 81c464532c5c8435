"""Streaming versions of the three headline metrics: monthly revenue, top categories and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, row_number, year
from pyspark.sql.streaming import StreamingQuery

from ordermart.analytics.headline import (
    TOP_CATEGORIES,
    top_categories,
    category_sales,
    order_months,
)
from ordermart.functions.money import ratio
from ordermart.functions.times import month_start
from ordermart.operators.joins import lookup
from ordermart.operators.relational import sort_by_period
from ordermart.schemas import ITEMS, ORDERS, PAYMENTS
from ordermart.session import run_concurrently
from ordermart.sources.batches import BatchTable, KeyedTable, RunningTotals
from ordermart.sources.database import Database
from ordermart.sources.scratch import materialize
from ordermart.streaming.combiners import deduplicate_stream, compute_partial_sums
from ordermart.streaming.runtime import for_each_batch, start_stream
from ordermart.transforms.orders import purchase_days
from ordermart.warehouse.admission import (
    unambiguous_customers,
    unambiguous_products,
    unambiguous_sellers,
    items_with_valid_times,
    join_products_and_sellers,
)


class StreamingRevenue:
    """Monthly revenue from a stream-stream join. Orders and payments are buffered in the join state."""

    SCHEMA = "year int, month int, payment_count long, total_revenue decimal(28,2)"

    def __init__(self, database: Database):
        self.database = database
        self.totals = RunningTotals(
            database, "live_revenue", self.SCHEMA, key=["year", "month"]
        )

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        customers: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        valid_customers = materialize(unambiguous_customers(customers))
        deduped_orders = deduplicate_stream(order_months(orders), ORDERS.key)
        deduped_payments = deduplicate_stream(
            payments.select(*PAYMENTS.key, "payment_value"), PAYMENTS.key
        )
        partial_sums = compute_partial_sums(
            deduped_payments, "order_id", "payment_value"
        ).toDF("order_id", "payment_count", "total_revenue")
        order_payments = partial_sums.join(deduped_orders, "order_id").drop("order_id")

        # Join customers per micro-batch: Spark can split a skewed key in a batch join, but not in a streaming join.
        def update_totals(batch_df: DataFrame, batch_id: int) -> None:
            period_cols = year("month").alias("year"), F.month("month").alias("month")
            joined = lookup(batch_df, valid_customers, "customer_id")
            self.totals.add(
                batch_id, joined.select(*period_cols, "payment_count", "total_revenue")
            )

        return start_stream(
            for_each_batch(order_payments, update_totals),
            self.database,
            "live_revenue",
            interval,
        )

    def read(self) -> DataFrame:
        return sort_by_period(self.totals.read(), "year", "month")


class StreamingTopCategories:
    """The best-selling categories in a stream of items, published after each micro-batch."""

    SALES = "category_name string, units long, total_sales decimal(28,2)"

    def __init__(self, database: Database, k: int = TOP_CATEGORIES):
        self.database = database
        self.k = k
        self.sales = RunningTotals(
            database, "live_category_sales", self.SALES, key=["category_name"]
        )
        self.ranking = BatchTable(
            database, "live_top_categories", f"position int, {self.SALES}"
        )

    def start(
        self,
        items: DataFrame,
        products: DataFrame,
        translation: DataFrame,
        sellers: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        lookups = [
            unambiguous_products(products, translation),
            unambiguous_sellers(sellers),
        ]
        dimensions = run_concurrently(
            self.database.spark, materialize, lookups
        ).values()

        def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
            sales = self.sales.add(
                batch_id,
                category_sales(
                    join_products_and_sellers(
                        items_with_valid_times(batch_df), *dimensions
                    )
                ),
            )
            top_k = top_categories(sales, self.k)
            position = row_number().over(
                Window.orderBy(desc("total_sales"), "category_name")
            )
            self.ranking.write(batch_id, top_k.withColumn("position", position))

        writer = for_each_batch(
            deduplicate_stream(items, ITEMS.key).drop(*ITEMS.key), update_ranking
        )
        return start_stream(writer, self.database, "live_categories", interval)

    def read(self) -> DataFrame:
        return self.ranking.last_batch().orderBy("position")


class StreamingRetention:
    """Tracks each customer's cohort month and whether they purchased in a later month. A late order may change both."""

    SCHEMA = "customer_id string, cohort_month date, repeats boolean"

    def __init__(self, database: Database):
        self.database = database
        self.standings = KeyedTable(
            database, "live_customer_standings", self.SCHEMA, key=["customer_id"]
        )

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        month = month_start("purchase_day")
        per_customer = purchase_days(orders).groupBy("customer_id")
        cohorts = per_customer.agg(
            F.min(month).alias("cohort_month"),
            (F.min(month) < F.max(month)).alias("repeats"),
        )
        writer = cohorts.writeStream.outputMode("update").foreachBatch(
            self.standings.upsert
        )
        return start_stream(writer, self.database, "live_retention", interval)

    def read(self) -> DataFrame:
        """Return the customer count, repeat customer count and retention rate for each cohort."""
        per_cohort = self.standings.read().groupBy("cohort_month")
        counts = per_cohort.agg(
            count("*").alias("total_customers"),
            count_if("repeats").alias("repeat_customers"),
        )
        return counts.withColumn(
            "retention_rate", ratio("repeat_customers", "total_customers")
        )
