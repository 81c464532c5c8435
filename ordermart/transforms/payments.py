"""Payment aggregation, installment splitting and allocation, exact to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ordermart.functions.money import (
    MONEY,
    TOTAL,
    divide_half_away,
    divide_toward_zero,
    from_cents,
    coalesce_zero,
    to_cents,
)
from ordermart.operators.joins import join_order_header
from ordermart.operators.numbering import repeat_rows
from ordermart.operators.relational import filter_not_null, sum_by
from ordermart.schemas import PAYMENTS
from ordermart.sources.scratch import materialize
from ordermart.transforms.orders import deduplicate_items, get_purchases


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    return payments.dropDuplicates(list(PAYMENTS.key))


def paid_per_order(payments: DataFrame) -> DataFrame:
    """Return the total ``paid`` and the ``payment_count`` for each order with payments."""
    per_order = deduplicate_payments(payments).groupBy("order_id")
    return per_order.agg(
        F.sum("payment_value").alias("paid"), count("*").alias("payment_count")
    )


def purchases_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join purchases to their payment totals. ``paid`` is null for orders without payments."""
    return get_purchases(orders).join(paid_per_order(payments), "order_id", "left")


def split_evenly(
    df: DataFrame, amount_col: str, count_col: str, index_col: str, share_col: str
) -> DataFrame:
    """Explode each distinct row into ``count_col`` rows, adding a 1-based index and an even share of its amount.

    Shares are truncated toward zero to whole cents and the last absorbs the remainder, so they sum to
    the exact amount. Rows with a count below 1 are dropped.
    """
    equal_share = from_cents(
        divide_toward_zero(to_cents(amount_col), col(count_col))
    ).cast(MONEY)
    exploded = repeat_rows(
        df.filter(col(count_col) >= 1).withColumn(share_col, equal_share),
        count_col,
        index_col,
    )
    last_share = (col(amount_col) - col(share_col) * (col(count_col) - 1)).cast(MONEY)
    share = when(col(index_col) == col(count_col), last_share).otherwise(col(share_col))
    return exploded.withColumns(
        {share_col: share, index_col: col(index_col).cast("int")}
    )


def installments(payments: DataFrame) -> DataFrame:
    """Return one row per installment of each payment."""
    payment_plans = payments.select(
        *PAYMENTS.key, "payment_value", "payment_installments"
    )
    exploded = split_evenly(
        payment_plans,
        "payment_value",
        "payment_installments",
        "installment_no",
        "installment_value",
    )
    return exploded.select(*PAYMENTS.key, "installment_no", "installment_value")


def find_unsplittable_payments(payments: DataFrame) -> DataFrame:
    """Return the distinct payments with no installments, with all their columns and a rejection ``reason``."""
    unsplittable = payments.filter(coalesce_zero("payment_installments") < 1).distinct()
    return unsplittable.withColumn("reason", lit("no_installments"))


def allocate_to_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each line of a paid order with its pro rata share of the payments as ``allocated``.

    Lines are weighted by price plus freight, or equally if the order total is 0. The last line absorbs
    the rounding remainder. Order totals use aggregations rather than window functions, so that no task
    has to buffer a whole order.
    """
    id_cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    # One join implies this null filter. Making it explicit gives both uses of the lines the same plan, enabling shuffle reuse.
    lines = deduplicate_items(
        filter_not_null(items, "order_id"),
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    )
    totals = lines.groupBy("order_id").agg(
        to_cents(F.sum("price") + F.sum("freight_value")).alias("weights"),
        count("*").alias("lines"),
        F.max("order_item_id").alias("last_line"),
    )
    weighted_lines = join_order_header(
        lines, totals.join(paid_per_order(payments), "order_id")
    )

    is_zero_total = col("weights") == 0
    line_weight = when(is_zero_total, 1).otherwise(
        to_cents(col("price") + col("freight_value"))
    )
    total_weight = when(is_zero_total, col("lines")).otherwise(col("weights"))
    weighted_lines = weighted_lines.withColumns(
        {"claim": to_cents("paid") * line_weight, "weights": total_weight}
    )
    is_last = col("order_item_id") == col("last_line")
    # Assign the full amount to the last line for now; the other lines' allocations are subtracted below.
    allocation = when(is_last, col("paid")).otherwise(
        from_cents(divide_half_away(col("claim"), col("weights")))
    )
    allocations = materialize(
        weighted_lines.select(
            *id_cols, allocation.alias("allocated"), is_last.alias("is_last")
        )
    )

    earlier_lines = allocations.filter("NOT is_last").drop("is_last")
    allocated_totals = sum_by(earlier_lines, ["order_id"], given="allocated")
    last_lines = allocations.filter("is_last").join(
        allocated_totals, "order_id", "left"
    )
    return earlier_lines.union(
        last_lines.select(
            *id_cols, (col("allocated") - coalesce_zero("given")).cast(TOTAL)
        )
    )
