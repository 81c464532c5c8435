"""Data quality checks on the feeds. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from ordermart import schemas
from ordermart.functions import case_when
from ordermart.functions.money import TOTAL, coalesce_zero
from ordermart.functions.times import parse_time, seconds_between
from ordermart.operators.constraints import (
    check_columns,
    check_foreign_key,
    check_primary_key,
)
from ordermart.operators.joins import lookup
from ordermart.operators.quantiles import quantile, rank_values
from ordermart.operators.relational import filter_not_null, union_all
from ordermart.schemas import FACT_FEEDS, Table
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import materialize
from ordermart.transforms.orders import deduplicate_items, order_totals
from ordermart.transforms.payments import paid_per_order
from ordermart.warehouse.admission import count_matches, translated_products
from ordermart.warehouse.dimensions import customer_members, seller_members

# Maps each timestamp ordering rule to its (expected earlier, expected later) columns.
TIME_ORDER_RULES = {
    "approval_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "carrier_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivery_before_carrier": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
}


def find_duplicate_fact_keys(feeds: Tables) -> DataFrame:
    """Return the fact keys that would appear ``n`` > 1 times if the feeds were joined without deduplication.

    Avoids join fan-out by annotating each row with the number of dimension rows it would match.
    """
    customers = count_matches(
        customer_members(feeds[schemas.CUSTOMERS]), "customer_id", out="customers"
    )
    sellers = count_matches(
        seller_members(feeds[schemas.SELLERS]), "seller_id", out="sellers"
    )
    catalogue = translated_products(feeds[schemas.PRODUCTS], feeds[schemas.TRANSLATION])
    products = count_matches(catalogue, "product_id", out="products")
    orders = lookup(feeds[schemas.ORDERS], customers, "customer_id")
    items = lookup(
        lookup(feeds[schemas.ITEMS], sellers, "seller_id"), products, "product_id"
    )

    def find_duplicates(
        fact: Table, df: DataFrame, match_count: Column | None = None
    ) -> DataFrame:
        record_id, *line_no = FACT_FEEDS[fact].key
        duplicates = check_primary_key(df, FACT_FEEDS[fact].key, match_count)
        report = duplicates.select(
            lit(fact.name), record_id, *(line_no or [lit(0)]), "n"
        )
        return report.toDF("table_name", "record_id", "line_no", "n")

    return union_all(
        [
            find_duplicates(schemas.FACT_ORDERS, orders, col("customers")),
            find_duplicates(
                schemas.FACT_ITEMS, items, col("sellers") * col("products")
            ),
            find_duplicates(schemas.FACT_PAYMENTS, feeds[schemas.PAYMENTS]),
            find_duplicates(schemas.FACT_REVIEWS, feeds[schemas.REVIEWS]),
        ]
    )


def find_orphan_keys(feeds: Tables) -> DataFrame:
    """Return the foreign key values that are missing from their parent feed, with their row counts.

    All feeds that reference the same parent are checked against it together.
    """

    def find_orphans(parent: Table) -> DataFrame:
        (key,) = parent.key
        children = [
            df.select(col(key).alias(feed.name))
            for feed, df in feeds.items()
            if key in feed.parents
        ]
        refs = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), children
        )
        orphans = check_foreign_key(refs, refs.columns, feeds[parent], key).toDF(
            "child_table", "missing_value", "n"
        )
        return orphans.select(
            "child_table", lit(key).alias("child_column"), "missing_value", "n"
        )

    return union_all(
        map(
            find_orphans,
            dict.fromkeys(parent for feed in feeds for parent in feed.parents.values()),
        )
    )


def find_column_violations(feeds: Tables) -> DataFrame:
    """Count missing required values, overlong strings and invalid timestamps per feed and column."""
    return union_all(
        check_columns(df, feed.required, feed.widths, feed.times).select(
            lit(feed.name).alias("feed"), "*"
        )
        for feed, df in feeds.items()
    )


def find_milestone_conflicts(orders: DataFrame) -> DataFrame:
    """Return each timestamp ``rule`` that an order violates, with the gap in seconds for out-of-order timestamps."""

    def build_violation(rule: str, is_violated: Column, gap: Column) -> Column:
        return when(
            is_violated,
            struct(lit(rule).alias("rule"), gap.cast("long").alias("gap_seconds")),
        )

    parsed = orders.select(
        "order_id",
        (col("order_status") == "delivered").alias("delivered"),
        isnotnull("order_delivered_customer_date").alias("timed"),
        *(parse_time(name).alias(name) for name in schemas.ORDERS.times),
    )
    gaps = {
        rule: seconds_between(later, earlier)
        for rule, (earlier, later) in TIME_ORDER_RULES.items()
    }
    violations = array(
        *(build_violation(rule, gap > 0, gap) for rule, gap in gaps.items()),
        build_violation(
            "delivered_without_time", expr("delivered AND NOT timed"), lit(None)
        ),
        build_violation(
            "time_without_delivered", expr("timed AND NOT delivered"), lit(None)
        ),
    )
    return filter_not_null(
        parsed.select("order_id", inline(violations)), "rule"
    ).distinct()


def find_unbalanced_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the orders whose payments differ from price plus freight, or that have no items or no payments."""
    totals = order_totals(items).join(paid_per_order(payments), "order_id", "full")
    difference = (coalesce_zero("paid") - coalesce_zero("total_value")).cast(TOTAL)
    outcome = case_when(
        [
            (isnull("total_value"), "no_items"),
            (isnull("paid"), "no_payments"),
            (difference < 0, "underpaid"),
            (difference > 0, "overpaid"),
        ]
    )
    balances = totals.select(
        "order_id",
        coalesce_zero("total_value"),
        coalesce_zero("paid"),
        difference,
        outcome,
    )
    return filter_not_null(
        balances.toDF("order_id", "billed", "paid", "difference", "outcome"), "outcome"
    )


def find_price_outliers(items: DataFrame, factor: int = 20) -> DataFrame:
    """Return the items whose price is non-positive or at least ``factor`` times their product's ``usual_price``.

    ``usual_price`` is the exact median of the product's positive prices, so it is robust to a few typos.
    """
    deduped = deduplicate_items(items, "product_id", "price")
    per_product = rank_values(
        deduped.filter("price > 0"), ["product_id"], "price"
    ).groupBy("product_id")
    with_median = lookup(
        items,
        per_product.agg(quantile("price", 50).alias("usual_price")),
        "product_id",
        "left",
    )
    price = col("price")
    outlier_type = when(price <= 0, "not_positive").when(
        price >= col("usual_price") * factor, "too_high"
    )
    outliers = filter_not_null(
        with_median.withColumn("finding", outlier_type), "finding"
    )
    return deduplicate_items(outliers, "product_id", "price", "usual_price", "finding")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return the landing files with the same lines, in the same order, as an ``original`` whose name sorts first.

    A file's fingerprint is a sum of line hashes, so it can be computed in parallel for files of any size.
    """
    hashes = [
        F.sum(xxhash64(lit(seed), "line_no", "line_text").cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    fingerprint = concat_ws(" ", "feed", *hashes).alias("fingerprint")
    files = materialize(
        lines.groupBy("file_name", "feed").agg(
            count("*").alias("line_count"), fingerprint
        )
    )
    originals = files.groupBy("fingerprint").agg(F.min("file_name").alias("original"))
    return (
        lookup(files, originals, "fingerprint")
        .filter("file_name > original")
        .drop("fingerprint")
    )
