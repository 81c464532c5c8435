"""Control totals of stored tables, used to reconcile and sign off a load."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when, year

from ordermart import schemas
from ordermart.functions import hash_128
from ordermart.functions.money import TOTAL, coalesce_zero, total
from ordermart.functions.times import date_from_key, year_month
from ordermart.operators.relational import union_all
from ordermart.operators.sieves import split_possible_duplicates
from ordermart.schemas import DIMENSIONS, FACT_FEEDS, STAR, Table, quarantine_table
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import materialize

_CONTROL_AMOUNTS = ("price", "payment_value")
_QUARANTINE_TABLES = {
    fact.name: quarantine_table(feed) for fact, feed in FACT_FEEDS.items()
}


def table_totals(warehouse: Database, tables: Iterable[Table] = STAR) -> DataFrame:
    """Return each stored table's ``row_count``, ``rejected_count`` (quarantined rows) and monetary ``amount``."""

    def read_entries(table: Table) -> Iterator[DataFrame]:
        name = lit(table.name)
        yield warehouse.read_or_empty(table).select(
            name, lit(True), _control_amount(table)
        )
        if table.name in _QUARANTINE_TABLES:
            yield warehouse.read_or_empty(_QUARANTINE_TABLES[table.name]).select(
                name, lit(False), lit(None)
            )
        # A placeholder row keeps empty tables in the result. It counts as neither loaded nor rejected.
        yield warehouse.spark.range(1, numPartitions=1).select(
            name, lit(None), lit(None)
        )

    entries = union_all(
        df.toDF("table_name", "loaded", "amount")
        for table in tables
        for df in read_entries(table)
    )
    return entries.groupBy("table_name").agg(
        count_if("loaded").alias("row_count"),
        count_if(~col("loaded")).alias("rejected_count"),
        F.sum("amount").cast(TOTAL).alias("amount"),
    )


def monthly_totals(star: Tables) -> DataFrame:
    """Aggregate orders, items, sales, payments and revenue by purchase month (``none`` if no order was loaded)."""
    entries = star[schemas.FACT_ORDERS].select("order_id", "order_date_key")
    for fact, amount_col in (
        (schemas.FACT_ITEMS, "price"),
        (schemas.FACT_PAYMENTS, "payment_value"),
    ):
        entries = entries.unionByName(
            star[fact].select("order_id", amount_col), allowMissingColumns=True
        )
    per_order = entries.groupBy("order_id").agg(
        F.max("order_date_key").alias("order_date_key"),
        count("price").alias("items"),
        F.sum("price").alias("sales"),
        count("payment_value").alias("payments"),
        F.sum("payment_value").alias("revenue"),
    )
    month = coalesce(year_month(date_from_key("order_date_key")), lit("none"))
    return per_order.groupBy(month.alias("purchase_month")).agg(
        count("order_date_key").alias("order_count"),
        F.sum("items").alias("item_count"),
        total("sales").alias("sales"),
        F.sum("payments").alias("payment_count"),
        total("revenue").alias("revenue"),
    )


def partition_totals(warehouse: Database) -> DataFrame:
    """Return ``row_count``, ``last_date_key`` and, for items, ``sales`` per dated fact and monthly partition."""

    def aggregate_by_month(fact: Table) -> DataFrame:
        day = date_from_key(fact.dated_by)
        group_cols = (
            lit(fact.name).alias("table_name"),
            year(day).alias("year"),
            F.month(day).alias("month"),
        )
        measures = F.max(fact.dated_by).alias("last_date_key"), F.sum(
            _control_amount(fact)
        ).cast(TOTAL).alias("sales")
        return (
            warehouse.read(fact)
            .groupBy(*group_cols)
            .agg(count("*").alias("row_count"), *measures)
        )

    return union_all(map(aggregate_by_month, schemas.DATED_FACTS))


def table_changes(before: Tables, after: Tables) -> DataFrame:
    """Return each table's maximum key and its counts of added, total and changed or deleted rows after a load.

    Rows are compared by a 128-bit hash of all their columns. The result is materialized eagerly because,
    in a larger plan, Spark would treat comparisons of the same directories at different times as identical.
    """

    def diff_table(table: Table) -> DataFrame:
        combined = (
            before[table]
            .withColumn("_now", lit(False))
            .union(after[table].withColumn("_now", lit(True)))
        )
        grouped = combined.groupBy(
            hash_128(*table.columns), *(table.key if table in DIMENSIONS else ())
        )
        row_counts = grouped.agg(
            count_if("_now").alias("_new"), count_if(~col("_now")).alias("_old")
        )
        max_key = (
            coalesce_zero(F.max(when(col("_new") > 0, col(table.key[0]))))
            if table in DIMENSIONS
            else lit(None)
        )
        return row_counts.agg(
            lit(table.name).alias("table_name"),
            coalesce_zero(F.sum(expr("greatest(_new - _old, 0)"))).alias("rows_added"),
            coalesce_zero(F.sum("_new")).alias("rows_total"),
            max_key.cast("long").alias("max_key"),
            coalesce_zero(F.sum(expr("greatest(_old - _new, 0)"))).alias(
                "rows_changed"
            ),
        )

    return materialize(union_all(map(diff_table, after)))


def reconciliation(feeds: Tables, warehouse: Database) -> DataFrame:
    """Reconcile each fact's rows and amounts with its feed. Both ``unexplained`` values are 0 after a correct load."""

    def reconcile_fact(fact: Table, feed: Table) -> DataFrame:
        def tag_rows(df: DataFrame, status: str, copies: Column) -> DataFrame:
            return df.select(
                lit(status).alias("fate"),
                copies.alias("copies"),
                _control_amount(feed).alias("amount"),
            )

        def count_rows(status: str) -> Column:
            return count_if(col("fate") == status)

        def sum_amount(status: str) -> Column:
            return total(when(col("fate") == status, col("amount")))

        unique_df, possible_duplicates = split_possible_duplicates(
            feeds[feed].select(feed.columns), feed.columns
        )
        row_counts = (
            possible_duplicates.groupBy(feed.columns)
            .count()
            .union(unique_df.withColumn("count", lit(1)))
        )
        source_df = tag_rows(row_counts, "offered", col("count"))
        loaded_df = tag_rows(warehouse.read(fact), "loaded", lit(0))
        rejected_df = tag_rows(
            warehouse.read_or_empty(quarantine_table(feed)), "rejected", lit(0)
        )
        feed_row_count = coalesce_zero(F.sum("copies"))
        return union_all([source_df, loaded_df, rejected_df]).agg(
            lit(fact.name).alias("table_name"),
            feed_row_count.alias("feed_rows"),
            (feed_row_count - count_rows("offered")).alias("repeated_rows"),
            count_rows("loaded").alias("loaded_rows"),
            count_rows("rejected").alias("rejected_rows"),
            (
                count_rows("offered") - count_rows("loaded") - count_rows("rejected")
            ).alias("unexplained_rows"),
            sum_amount("loaded").alias("loaded_amount"),
            sum_amount("rejected").alias("rejected_amount"),
            (sum_amount("offered") - sum_amount("loaded") - sum_amount("rejected"))
            .cast(TOTAL)
            .alias("unexplained_amount"),
        )

    return union_all(reconcile_fact(fact, feed) for fact, feed in FACT_FEEDS.items())


def _control_amount(table: Table) -> Column:
    """Return the amount column used for a table's control total, or null if it has none."""
    return next(
        (col(name) for name in _CONTROL_AMOUNTS if name in table.columns),
        lit(None).cast(TOTAL),
    )
