"""Builders for the four fact tables.

Each builder resolves a feed row's dimension keys or records a rejection reason. Feeds are deduplicated first, so
duplicates are reduced before any shuffle and can't skew a lookup. Unique rows bypass the deduplication shuffle.
Date keys are computed rather than joined, because the date dimension contains every valid date in the feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from ordermart import schemas
from ordermart.functions import any_of, case_when, hash_128
from ordermart.functions.money import TOTAL, coalesce_zero
from ordermart.functions.times import date_key, parse_time
from ordermart.operators.joins import lookup
from ordermart.operators.relational import distinct_rows
from ordermart.operators.sieves import split_possible_duplicates, deduplicate_rows
from ordermart.schemas import FACT_FEEDS, SOURCE_DIGEST, Table, quarantine_table
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import materialize
from ordermart.transforms.payments import paid_per_order
from ordermart.warehouse.admission import count_matches, match_failure_reason

# Maps each feed timestamp column to its role-playing date key.
DATE_ROLES = {
    "order_purchase_timestamp": "order_date_key",
    "order_approved_at": "approved_date_key",
    "order_delivered_carrier_date": "delivered_carrier_date_key",
    "order_delivered_customer_date": "delivered_customer_date_key",
    "order_estimated_delivery_date": "estimated_delivery_date_key",
    "shipping_limit_date": "shipping_date_key",
    "review_creation_date": "creation_date_key",
    "review_answer_timestamp": "answer_date_key",
}


@dataclass(frozen=True)
class ValidatedRows:
    """Deduplicated feed rows with their fact columns and a rejection ``reason`` that is null for valid rows."""

    fact: Table
    rows: DataFrame
    carried: Sequence[str] = ()
    """Pass-through columns retained on valid rows for downstream steps."""

    @property
    def quarantine(self) -> Table:
        return quarantine_table(FACT_FEEDS[self.fact])

    def rejected(self) -> DataFrame:
        """Return the rejected rows with all their feed columns and the first applicable rejection reason."""
        return self._split(self.rows)[self.quarantine]

    def tables(self, persist: Callable[[DataFrame], DataFrame] = materialize) -> Tables:
        """Return the fact and quarantine rows, computed in a single pass and stored by ``persist``."""
        quarantine_cols = [
            name for name in self.quarantine.columns if name not in self.fact.columns
        ]
        quarantine_exprs = [
            when(isnotnull("reason"), col(name)).alias(name) for name in quarantine_cols
        ]
        return self._split(
            persist(
                self.rows.select(
                    *self.fact.columns, SOURCE_DIGEST, *self.carried, *quarantine_exprs
                )
            )
        )

    def _split(self, df: DataFrame) -> Tables:
        return {
            self.fact: df.filter(isnull("reason")).select(
                *self.fact.columns, SOURCE_DIGEST, *self.carried
            ),
            self.quarantine: df.filter(isnotnull("reason")).select(
                self.quarantine.columns
            ),
        }


def source_digest(feed: Table) -> Column:
    """Hash a whole feed row. Each column is hashed first, so that the position of nulls affects the result."""
    return xxhash64(*map(xxhash64, feed.columns))


def get_partition_time_column(fact: Table) -> str:
    """Return the feed timestamp column from which a fact's ``dated_by`` key is derived."""
    return next(
        time_col for time_col, key_col in DATE_ROLES.items() if key_col == fact.dated_by
    )


def fact_orders(
    orders: DataFrame, dim_customer: DataFrame, carried: Sequence[str] = ()
) -> ValidatedRows:
    """Build the orders fact. Each order requires exactly one matching customer row and valid timestamps.

    Carrier and delivery timestamps may be null. The customer columns in ``carried`` are passed through.
    """
    customer_keys = count_matches(dim_customer, "customer_id", "customer_key", *carried)
    reason = coalesce(
        match_failure_reason("matches", "customer"),
        when(_is_missing("order_approved_at"), "not_approved").when(
            _has_invalid_timestamp(schemas.ORDERS), "bad_time"
        ),
    )
    df = lookup(
        _deduplicate_feed(schemas.ORDERS, orders), customer_keys, "customer_id", "left"
    )
    return _build_screened(schemas.FACT_ORDERS, df, reason, carried)


def fact_order_items(
    items: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    products: DataFrame,
    carried: Sequence[str] = (),
) -> ValidatedRows:
    """Build the items fact. Each item requires exactly one product row, exactly one seller row and a valid timestamp.

    A matching order isn't required. The ``products`` feed distinguishes untranslated products from unknown ones.
    The seller columns in ``carried`` are passed through.
    """
    all_products = dim_product.select("product_id", "product_key").unionByName(
        products.select("product_id"), allowMissingColumns=True
    )
    product_keys = all_products.groupBy("product_id").agg(
        count("product_key").alias("product_matches"),
        F.min("product_key").alias("product_key"),
    )
    seller_keys = count_matches(
        dim_seller, "seller_id", "seller_key", *carried, out="seller_matches"
    )
    # Resolve each product-seller pair once, then use a hash of both IDs as the join key so items are shuffled only once.
    id_cols = "product_id", "seller_id"
    pair_keys = lookup(
        distinct_rows(items, *id_cols), product_keys, "product_id", "left"
    )
    pair_keys = lookup(pair_keys, seller_keys, "seller_id", "left").withColumn(
        "offer", hash_128(*id_cols)
    )
    lines = (
        _deduplicate_feed(schemas.ITEMS, items)
        .withColumn("offer", hash_128(*id_cols))
        .drop(*id_cols)
    )
    df = lookup(lines, pair_keys, "offer", "left")
    reason = coalesce(
        when(col("product_matches") == 0, "untranslated_product"),
        match_failure_reason("product_matches", "product"),
        match_failure_reason("seller_matches", "seller"),
        when(_has_invalid_timestamp(schemas.ITEMS), "bad_time"),
    )
    return _build_screened(schemas.FACT_ITEMS, df, reason, carried)


def fact_payments(payments: DataFrame, dim_payment_type: DataFrame) -> ValidatedRows:
    """Build the payments fact. Each payment requires a known payment type, but not a matching order."""
    df = lookup(
        _deduplicate_feed(schemas.PAYMENTS, payments),
        dim_payment_type,
        "payment_type",
        "left",
    )
    reason = when(isnull("payment_type_key"), "unknown_payment_type")
    return _build_screened(
        schemas.FACT_PAYMENTS,
        df.withColumn("payment_seq", col("payment_sequential")),
        reason,
    )


def fact_reviews(
    reviews: DataFrame, dim_review_score: DataFrame, loaded_orders: DataFrame
) -> ValidatedRows:
    """Build the reviews fact, omitting text. Each review requires a unique ID, two valid timestamps and a loaded order."""
    unique_reviews, possible_duplicates = split_possible_duplicates(
        reviews.select(schemas.REVIEWS.columns), ["review_id"]
    )
    possible_duplicates = possible_duplicates.distinct()
    duplicate_flags = possible_duplicates.groupBy("review_id").agg(
        (count("*") > 1).alias("is_shared")
    )
    flagged_reviews = lookup(
        possible_duplicates, duplicate_flags.filter("is_shared"), "review_id", "left"
    )
    df = _prepare_for_lookup(
        schemas.REVIEWS,
        flagged_reviews.unionByName(unique_reviews, allowMissingColumns=True),
    )
    df = lookup(
        with_order_presence(df, loaded_orders), dim_review_score, "review_score", "left"
    )
    reason = case_when(
        [
            (col("is_shared"), "repeated_key"),
            (_is_missing("review_answer_timestamp"), "not_answered"),
            (_has_invalid_timestamp(schemas.REVIEWS), "bad_time"),
            (isnull("review_score_key"), "unknown_score"),
            (isnull("has_order"), "unknown_order"),
        ]
    )
    return _build_screened(schemas.FACT_REVIEWS, df, reason)


def with_order_presence(df: DataFrame, loaded_orders: DataFrame) -> DataFrame:
    """Add ``has_order``: true if the row's order is in ``loaded_orders``, otherwise null."""
    return lookup(
        df,
        loaded_orders.select("order_id", lit(True).alias("has_order")),
        "order_id",
        "left",
    )


def missing_amounts(
    rejected_orders: DataFrame, rejected_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each rejected order and item with the amount that its rejection excludes from reports."""

    def select_amounts(
        df: DataFrame, feed: Table, item_id: Column, amount: Column
    ) -> DataFrame:
        projected = df.select(
            lit(feed.name), "order_id", item_id, "reason", amount.cast(TOTAL)
        )
        return projected.toDF("feed", "order_id", "order_item_id", "reason", "amount")

    rejected_order_payments = lookup(
        payments, rejected_orders.select("order_id"), "order_id", "left_semi"
    )
    orders = rejected_orders.join(
        paid_per_order(rejected_order_payments), "order_id", "left"
    )
    return select_amounts(
        orders, schemas.ORDERS, lit(0), coalesce_zero("paid")
    ).unionByName(
        select_amounts(
            rejected_items, schemas.ITEMS, col("order_item_id"), col("price")
        )
    )


def _deduplicate_feed(feed: Table, df: DataFrame) -> DataFrame:
    return _prepare_for_lookup(feed, deduplicate_rows(df.select(feed.columns)))


def _prepare_for_lookup(feed: Table, df: DataFrame) -> DataFrame:
    """Add the source digest, and replace valid timestamp strings with parsed values to reduce row size in joins."""
    parsed_times = {_moment(name): parse_time(name) for name in feed.times}
    invalid_times = {
        name: when(isnull(_moment(name)), col(name)) for name in feed.times
    }
    return df.withColumns(
        {SOURCE_DIGEST: source_digest(feed), **parsed_times}
    ).withColumns(invalid_times)


def _moment(time_col: str) -> str:
    return f"{time_col}_moment"


def _is_missing(time_col: str) -> Column:
    return isnull(time_col) & isnull(_moment(time_col))


def _has_invalid_timestamp(feed: Table) -> Column:
    return any_of(
        isnull(_moment(name)) if name in feed.required else isnotnull(name)
        for name in feed.times
    )


def _build_screened(
    fact: Table, df: DataFrame, reason: Column, carried: Sequence[str] = ()
) -> ValidatedRows:
    feed = FACT_FEEDS[fact]
    date_keys = {DATE_ROLES[name]: date_key(_moment(name)) for name in feed.times}
    time_strings = {
        name: coalesce(name, col(_moment(name)).cast("string")) for name in feed.times
    }
    columns = dict.fromkeys(
        [*fact.columns, *feed.columns, SOURCE_DIGEST, *carried, "reason"]
    )
    return ValidatedRows(
        fact,
        df.withColumns({**date_keys, **time_strings, "reason": reason}).select(
            *columns
        ),
        carried,
    )
