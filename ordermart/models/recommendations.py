"""Product recommendations based on association rules mined from purchase sequences.

Each purchase is paired with a fixed number of the same customer's preceding and following purchases, so the
pair count is linear in purchases, even for very active customers. A rule links a source product to a target,
regardless of the target's popularity, when enough of the source's buyers have that pair. A product's score is
its share of all purchases plus the total strength of the rules linking the customer's purchased products to it.
Recommendations are the exact top k of the full catalogue by that score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ordermart.functions.money import coalesce_zero
from ordermart.operators.joins import join_order_header, lookup
from ordermart.operators.numbering import repeat_rows
from ordermart.operators.relational import filter_not_null
from ordermart.operators.windows import over_blocks, row_number
from ordermart.session import estimate_partitions
from ordermart.sources.scratch import keeping_only_result, materialize
from ordermart.transforms.orders import get_purchases

# Smoothing term added to a product's buyer count to down-weight rules with low support.
DAMPING = 10
# Weight of a rule with 100% confidence, expressed as a share of all purchases.
RULE_WEIGHT = 0.015

# Purchased products per bucket when splitting one customer's work across tasks.
_PART_PRODUCTS = 1024
# Maximum number of rank ranges (one row each) in the popularity share lookup table.
_RANK_SPANS = 65536


def purchase_history(orders: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Return the products each customer purchased before the cutoff, with their ``first_bought`` time."""
    prior_purchases = get_purchases(orders).filter(col("purchase_day") < cutoff)
    by_customer_product = join_order_header(items, prior_purchases).groupBy(
        "customer_id", "product_id"
    )
    return by_customer_product.agg(F.min("purchased_at").alias("first_bought"))


@keeping_only_result
def recommend(
    history: DataFrame, k: int = 10, reach: int = 8, min_confidence: float = 0.03
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, with their ``position`` and ``score``.

    Purchases up to ``reach`` positions apart are paired. Rule strength is proportional to the confidence in
    excess of ``min_confidence``, so each product is the source of fewer than ``2 * reach / min_confidence`` rules.
    """
    history = materialize(history)
    catalogue = materialize(_rank_by_popularity(history))
    # Numeric IDs make later shuffles cheaper. Materialize them so they stay stable across task retries.
    product_counts = history.groupBy("customer_id").agg(count("*").alias("products"))
    customers = materialize(
        product_counts.withColumn("customer", monotonically_increasing_id())
    )
    indexed = lookup(
        filter_not_null(history, "product_id"), customers, "customer_id"
    ).drop("customer_id")
    ordered = over_blocks(
        indexed, ["customer"], ["first_bought", "product_id"], turn=row_number()
    )
    max_rank = catalogue.count()
    rank = col("rank").cast("int" if max_rank < 2**31 else "long")
    num_buckets = ceil(col("products") / _PART_PRODUCTS).alias("parts")
    purchases = materialize(
        lookup(ordered, catalogue, "product_id").select(
            "customer", num_buckets, "turn", rank, "buyers"
        )
    )

    rules = materialize(_mine_association_rules(purchases, reach, min_confidence))
    rule_matches = lookup(purchases, rules, "rank").select(
        "customer", "parts", "targets", "strength"
    )
    owned = purchases.select(
        "customer", "parts", array("rank").alias("targets"), lit(True).alias("owned")
    )
    # A customer with n products lacks at least k of the n + k most popular. Others can only outscore those via a rule.
    depths = customers.select(
        "customer",
        num_buckets,
        least(col("products") + k, lit(max_rank)).alias("depth"),
    )
    popular = _popular_candidates(depths).withColumn(
        "targets", col("targets").cast(rules.schema["targets"].dataType)
    )
    candidates = rule_matches.unionByName(
        popular, allowMissingColumns=True
    ).unionByName(owned, allowMissingColumns=True)
    num_rule_targets = rules.agg(
        coalesce_zero(F.sum(size("targets") * col("buyers")))
    ).first()[0]
    unowned = _sum_unowned_strengths(
        candidates, num_rule_targets + 2 * purchases.count() + k * customers.count()
    )

    scored = _with_popularity_share(unowned, catalogue, max_rank).withColumn(
        "score", col("share") + col("strength")
    )
    top_products = _top_k_per_group(
        _top_k_per_group(scored, k, "customer", "part"), k, "customer"
    )
    recommendations = lookup(
        top_products.join(customers, "customer"), catalogue, "rank"
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    buyer_counts = history.groupBy("product_id").agg(count("*").alias("buyers"))
    ranked = over_blocks(
        buyer_counts, [], [-col("buyers"), "product_id"], rank=row_number()
    )
    return ranked.withColumn("share", col("buyers") / max(history.count(), 1))


def _mine_association_rules(
    purchases: DataFrame, reach: int, min_confidence: float
) -> DataFrame:
    """Return rule ``targets`` grouped by source product (``rank``, ``buyers``) and rule ``strength``."""
    # Purchases near a chunk boundary are replicated to the adjacent chunk, only to complete the window frames there.
    positions = (
        greatest(col("turn") + offset, lit(0)) for offset in (-reach, 0, reach)
    )
    first_chunk, own_chunk, last_chunk = (
        floor(position / _PART_PRODUCTS) for position in positions
    )
    chunked = purchases.withColumn(
        "stretch", explode(sequence(first_chunk, last_chunk))
    )
    num_partitions = estimate_partitions(
        purchases.sparkSession, 2 * reach * purchases.count()
    )
    window = (
        Window.partitionBy("customer", "stretch")
        .orderBy("turn")
        .rowsBetween(-reach, reach)
    )
    windowed = chunked.repartition(num_partitions, "customer", "stretch").withColumn(
        "near", collect_list("rank").over(window)
    )
    pairs = windowed.filter(col("stretch") == own_chunk).select(
        "rank", "buyers", explode("near").alias("target")
    )
    pair_counts = (
        pairs.filter("target <> rank").groupBy("rank", "buyers", "target").count()
    )
    excess = col("count") / (col("buyers") + DAMPING) - min_confidence
    by_strength = pair_counts.filter(excess > 0).groupBy(
        "rank", "buyers", _quantize_strength(excess).alias("strength")
    )
    return by_strength.agg(collect_list("target").alias("targets"))


def _popular_candidates(depths: DataFrame) -> DataFrame:
    """Generate ranks 1 to ``depth`` for each customer, split into ``targets`` arrays of bounded size."""
    chunks = repeat_rows(
        depths.withColumn("runs", ceil(col("depth") / _PART_PRODUCTS)), "runs", "run"
    )
    chunk_end = col("run") * _PART_PRODUCTS
    ranks = sequence(chunk_end - (_PART_PRODUCTS - 1), least(chunk_end, "depth"))
    return chunks.select("customer", "parts", ranks.alias("targets"))


def _sum_unowned_strengths(candidates: DataFrame, num_targets: int) -> DataFrame:
    """Sum ``strength`` per customer and unowned product ``rank``. ``num_targets`` is the total size of all arrays.

    The ``targets`` arrays are exploded after the shuffle. For customers with multiple buckets (``parts``), targets
    are distributed individually across the buckets to avoid skew.
    """
    singletons = transform("targets", lambda target: array(target))
    target_arrays = when(col("parts") > 1, singletons).otherwise(array("targets"))
    salted = candidates.withColumn("targets", explode(target_arrays)).withColumn(
        "part", col("targets")[0] % col("parts")
    )
    repartitioned = salted.repartition(
        estimate_partitions(candidates.sparkSession, num_targets), "customer", "part"
    )
    by_rank = repartitioned.withColumn("rank", explode_outer("targets")).groupBy(
        "customer", "part", "rank"
    )
    totals = by_rank.agg(
        coalesce_zero(F.sum("strength")).alias("strength"),
        F.max("owned").alias("owned"),
    )
    return totals.filter("owned IS NULL")


def _with_popularity_share(
    rows: DataFrame, catalogue: DataFrame, max_rank: int
) -> DataFrame:
    """Add the popularity ``share`` for each row's ``rank`` without shuffling ``rows``.

    Share is a decreasing step function of rank, with at most sqrt(2n) steps for n purchases. Grouped by rank range,
    the steps are small enough to broadcast regardless of catalogue size.
    """
    rank_range = floor(col("rank") / (max_rank // _RANK_SPANS + 1))
    step_bounds = catalogue.groupBy(rank_range.alias("span"), "share").agg(
        F.max("rank").alias("last")
    )
    share_lookup = step_bounds.groupBy("span").agg(
        sort_array(collect_list(struct("last", "share"))).alias("steps")
    )
    step = get(F.filter("steps", lambda step: step["last"] >= col("rank")), 0)
    joined = rows.join(broadcast(share_lookup), rank_range == col("span"), "left")
    return joined.select(*rows.columns, step["share"].alias("share"))


def _top_k_per_group(scored: DataFrame, k: int, *group: str) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy(*group).orderBy(desc("score"), "rank")
    )
    return scored.withColumn("position", position).filter(col("position") <= k)


def _quantize_strength(excess_confidence: Column) -> Column:
    """Round rule strength up to a multiple of 2**-32, so sums are exact and independent of row order."""
    return ceil(excess_confidence * RULE_WEIGHT * 2**32) / 2**32
