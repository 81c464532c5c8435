"""Item co-occurrence graph operators over distinct (``basket``, ``item``) rows.

A basket of n items implies n squared edges, so edges are built between equivalence classes of items instead.
Baskets are grouped into tiers by the order of magnitude of their size. Within a tier, items share a class if they
appear in exactly the same baskets of that tier and all higher tiers. A large basket therefore has few classes, no
matter how many small baskets distinguish its items. The co-occurrence count of two items is the sum of their
classes' co-occurrence counts across tiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermart.functions.money import coalesce_zero
from ordermart.operators.joins import lookup
from ordermart.operators.relational import distinct_rows
from ordermart.session import shuffle_partitions
from ordermart.sources.scratch import keeping_only_result, materialize

# Approximate rows per side in each join tile, so that no single task processes an entire large basket or class.
TILE_ROWS = 128

# Width of each tier in log2(basket size).
_TIER_BITS = 4
# Iterations within one plan reuse the membership shuffles; truncating the lineage keeps query planning fast.
_ITERATIONS_PER_PLAN = 2


def filter_multi_item_baskets(members: DataFrame) -> DataFrame:
    """Keep rows from baskets with at least two items, add the basket ``size`` and materialize the result."""
    basket_sizes = (
        members.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup(members, basket_sizes, "basket"))


@keeping_only_result
def frequent_pairs(
    members: DataFrame, min_baskets: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` whose co-occurrence count ``together`` is at least ``min_baskets``.

    ``baskets_a`` and ``baskets_b`` are each item's basket count. Infrequent items are pruned first, and only item
    pairs that appear in the result are ever generated.
    """
    frequent_items = (
        members.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    members = filter_multi_item_baskets(lookup(members, frequent_items, "item"))
    classes = build_item_classes(members, "baskets")
    edges = count_class_cooccurrences(members, classes, tile_rows).withColumn(
        "together", col("shared") + col("shared_above")
    )
    edges = materialize(edges.filter(col("together") >= min_baskets))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        keyed_edges = edges.withColumns(
            {"meeting": struct("class_a", "class_b"), "class": col(f"class_{side}")}
        )
        tile_cols = _tile_columns(
            "item", f"class_size_{side}", f"class_size_{other_side}", tile_rows
        )
        endpoint = struct("item", "baskets").alias("end")
        return lookup(classes, keyed_edges, "class").select(
            "meeting", "together", endpoint, *tile_cols
        )

    pairs = _join_tiles(build_join_side("a", "b"), build_join_side("b", "a")).filter(
        "end_a <> end_b"
    )
    by_pair = pairs.groupBy(
        least("end_a", "end_b").alias("a"), greatest("end_a", "end_b").alias("b")
    )
    # A pair can qualify in several tiers. The lowest tier's count includes all its baskets, so take the maximum.
    pair_counts = by_pair.agg(F.max("together_a").alias("together"))
    columns = [
        col(suffix)[name].alias(f"{name}_{suffix}")
        for name in ("item", "baskets")
        for suffix in "ab"
    ]
    return pair_counts.select(*columns, "together")


@keeping_only_result
def neighbour_counts(members: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Count the distinct ``neighbours`` that share a basket with each ``item``.

    Expects the output of ``filter_multi_item_baskets``. Neighbours are counted a whole class at a time, in the
    highest tier where they co-occur with the item.
    """
    classes = build_item_classes(members)
    edges = count_class_cooccurrences(members, classes, tile_rows).filter(
        "shared_above = 0"
    )
    reverse_count = when(col("class_a") != col("class_b"), col("class_size_a"))
    directed_counts = edges.select(
        stack(lit(2), "class_a", "class_size_b", "class_b", reverse_count).alias(
            "class", "met"
        )
    )
    tier_counts = lookup(
        classes,
        directed_counts.groupBy("class").agg(F.sum("met").alias("met")),
        "class",
    )
    return tier_counts.groupBy("item").agg((F.sum("met") - 1).alias("neighbours"))


@keeping_only_result
def page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``, weighting edges by the number of shared baskets.

    Expects the output of ``filter_multi_item_baskets``. Item-to-item edges are never enumerated. Each item
    contributes its score divided by its weighted degree to a sum (``pool``) for each of its baskets, then receives
    those sums minus its own contributions. Each iteration is linear in the size of ``members``.
    """
    degrees = members.groupBy("item").agg(
        count("*").alias("baskets"), F.sum(col("size") - 1).alias("weight")
    )
    # Numeric IDs make each iteration's shuffles cheaper. Materialize them so they stay stable across task retries.
    items = materialize(degrees.withColumn("node", monotonically_increasing_id()))
    basket_ids = materialize(
        distinct_rows(members, "basket").withColumn(
            "pool", monotonically_increasing_id()
        )
    )
    basket_members = lookup(
        lookup(members, items, "item"), basket_ids, "basket"
    ).select("node", "weight", "pool", lit(1))
    # A synthetic basket per item, with a negative multiplier, subtracts its own contributions without an extra join.
    self_corrections = items.select("node", "weight", -1 - col("node"), -col("baskets"))
    memberships = materialize(
        basket_members.union(self_corrections).toDF("node", "weight", "pool", "draws")
    )

    uniform_score = 1 / max(items.count(), 1)
    scores = items.withColumn("score", lit(uniform_score))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("draws") * col("held")
    )
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            "node", (col("score") / col("weight")).alias("offer")
        )
        basket_totals = (
            lookup(memberships, contributions, "node")
            .groupBy("pool")
            .agg(F.sum("offer").alias("held"))
        )
        scores = (
            lookup(memberships, basket_totals, "pool")
            .groupBy("node", "weight")
            .agg(updated_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.join(items, "node").select("item", "score")


def build_item_classes(members: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Assign each ``item`` a ``class``, ``class_size`` and ancestor classes (``above``) in each ``tier`` it occurs in.

    A class is fingerprinted by the XOR of its baskets' 128-bit hashes, which avoids collecting an item's baskets.
    Each fingerprint is then replaced with a numeric ID, which is much cheaper to shuffle.
    """
    hash_cols = ("high", "low")
    hashes = [bit_xor(xxhash64(lit(name), "basket")).alias(name) for name in hash_cols]
    tier_hashes = members.groupBy("item", *passthrough_cols, _size_tier()).agg(*hashes)
    window = Window.partitionBy("item").orderBy(desc("tier"))
    fingerprints = tier_hashes.withColumn(
        "name", struct(*(bit_xor(name).over(window).alias(name) for name in hash_cols))
    )
    fingerprints = materialize(fingerprints.drop(*hash_cols))
    class_sizes = fingerprints.groupBy("name").agg(count("*").alias("class_size"))
    indexed = lookup(
        fingerprints,
        materialize(class_sizes.withColumn("class", monotonically_increasing_id())),
        "name",
    )
    ancestors = collect_list(struct("tier", "class")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(indexed.drop("name").withColumn("above", ancestors))


def count_class_cooccurrences(
    members: DataFrame, classes: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the pairs ``class_a`` <= ``class_b`` that co-occur in a basket of their tier, with their class sizes.

    ``shared`` counts those baskets, and ``shared_above`` counts the higher-tier baskets that contain both.
    """
    representatives = classes.groupBy("class", "tier", "class_size", "above").agg(
        F.min("item").alias("item")
    )
    join_key = struct("item", "tier").alias("seat")
    keyed_members = members.select("*", _size_tier()).select(
        col("basket").alias("meeting"), join_key
    )
    basket_classes = materialize(
        lookup(
            keyed_members,
            representatives.select(join_key, "class", "class_size", "above"),
            "seat",
        ).drop("seat")
    )
    with_counts = lookup(
        basket_classes, basket_classes.groupBy("meeting").count(), "meeting"
    )
    tiled = with_counts.select(
        *basket_classes.columns, *_tile_columns("class", "count", "count", tile_rows)
    )

    pair_cols = ["class_a", "class_size_a", "class_b", "class_size_b"]
    pairs = (
        _join_tiles(tiled, tiled)
        .filter("class_a <= class_b")
        .withColumn("ancestors", _ancestor_pairs())
    )
    edges = materialize(
        pairs.groupBy(*pair_cols, "ancestors").agg(count("*").alias("shared"))
    )

    pair_counts = edges.select(
        _canonical_pair(col("class_a"), col("class_b")).alias("link"),
        col("shared").alias("inherited"),
    )
    ancestor_counts = lookup(
        edges.withColumn("link", explode("ancestors")), pair_counts, "link", "left"
    )
    totals = ancestor_counts.groupBy(*pair_cols, "shared").agg(
        coalesce_zero(F.sum("inherited")).alias("shared_above")
    )
    return totals.union(
        edges.filter(size("ancestors") == 0).select(*pair_cols, "shared", lit(0))
    )


def _size_tier() -> Column:
    return floor(log2("size") / _TIER_BITS).alias("tier")


def _canonical_pair(left: Column, right: Column) -> Column:
    return struct(least(left, right).alias("a"), greatest(left, right).alias("b"))


def _ancestor_pairs() -> Column:
    """Return a class pair's ancestor pairs, one for each higher tier in which both classes have a basket."""
    ancestors_b = map_from_entries("above_b")
    matched_a = F.filter(
        "above_a", lambda ancestor: array_contains("above_b.tier", ancestor["tier"])
    )
    return transform(
        matched_a,
        lambda ancestor: _canonical_pair(
            ancestor["class"], ancestors_b[ancestor["tier"]]
        ),
    )


def _tile_columns(
    key: str, size_col: str, other_size_col: str, tile_rows: int
) -> list[Column]:
    """Build columns that hash a row to its ``own`` tile and replicate it for each ``other`` tile it must join."""
    num_tiles, num_other_tiles = (
        ceil(col(name) / tile_rows) for name in (size_col, other_size_col)
    )
    other_tile = explode(sequence(lit(0), num_other_tiles - 1))
    return [pmod(xxhash64(key), num_tiles).alias("own"), other_tile.alias("other")]


def _join_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join tiled rows per ``meeting`` key. Small inputs fan out heavily, so use all shuffle partitions."""
    left = _add_column_suffix(left, "a")
    right = _add_column_suffix(right, "b")
    repartitioned = left.repartition(
        shuffle_partitions(left.sparkSession), "meeting_a", "own_a", "other_a"
    )
    return repartitioned.join(
        right.hint("merge"),
        expr("meeting_a = meeting_b AND own_a = other_b AND other_a = own_b"),
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
