"""Exact Hamming-distance search over 64-bit fingerprints, using vantage-point trees (Yianilos, 1993).

Each node splits its fingerprints in two by their distance to a vantage point. By the triangle inequality, these
distances differ for two fingerprints by at most the distance between them. So if the inner partition overlaps the
outer by the distance threshold, every matching pair lands together in at least one partition, and no cross-partition
comparison is needed. The top levels of a tree route fingerprints to overlapping shards; tasks build the subtrees.

Distances between fingerprints concentrate around their mean, so a wide overlap would replicate most of them at every
level. A matching pair is within half the threshold on one half of its bits, so each half gets its own tree with half
the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat_ws,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from ordermart.llm.documents import checkpoint_and_cleanup
from ordermart.llm.tasks import returning_memory
from ordermart.operators.joins import lookup

MAX_SHARD_SIZE = 1 << 20
LEAF_SIZE = 256

# A shard id is its path from the root, prefixed with the key of the fingerprint half that its tree covers.
_HALF_MASKS = {"H": -(1 << 32), "L": (1 << 32) - 1}
_ALL_BITS = -1
_LEVELS_PER_PASS = 6
# Samples are only used to choose splits. All fingerprints are routed and compared regardless of the splits chosen.
_TREE_SAMPLE_SIZE = 8192
_NODE_SAMPLE_SIZE = 256
_NUM_VANTAGE_CANDIDATES = 3
_MIN_SAVING = 0.05


class Split(NamedTuple):
    """A split by distance to ``vantage`` on the ``mask`` bits: inner up to ``inner_max``, outer from ``outer_min``."""

    vantage: int
    mask: int
    inner_max: int
    outer_min: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _popcount((points ^ self.vantage) & self.mask)
        return points[distances <= self.inner_max], points[distances >= self.outer_min]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges from a ``child`` to a smaller ``parent`` among distinct values of ``fingerprint``.

    The edges form the same connected components as all pairs within ``max_distance`` bits, but each shard emits at
    most one edge per fingerprint, so output grows linearly with the size of a near-duplicate cluster. By default,
    shards are sized to keep all cores busy, up to ``MAX_SHARD_SIZE``.
    """
    if shard_size is None:
        rows_per_core = (
            fingerprints.count()
            // fingerprints.sparkSession.sparkContext.defaultParallelism
        )
        shard_size = min(max(rows_per_core, 4 * LEAF_SIZE), MAX_SHARD_SIZE)

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["fingerprint"].to_numpy())
        with returning_memory():
            parents = points[
                _component_roots(
                    points, _HALF_MASKS[shard["shard"][0].as_py()[0]], max_distance
                )
            ]
        return pa.table(
            {"child": points[points != parents], "parent": parents[points != parents]}
        )

    shards = _partition_into_shards(fingerprints, max_distance, shard_size)
    return shards.groupBy("shard").applyInArrow(
        find_shard_edges, "child long, parent long"
    )


def _partition_into_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split oversized shards a few tree levels per pass, until none remain or none can be split further."""

    def fit_tree(sample: pa.Table) -> pa.Table:
        shard_id = sample["shard"][0].as_py()
        points = np.sort(sample["fingerprint"].to_numpy())
        max_leaf_size = 0.8 * len(points) * shard_size / sample["count"][0].as_py()
        splits = _build_top_levels(
            points, _HALF_MASKS[shard_id[0]], max_distance, max_leaf_size
        )
        return pa.table(
            {
                "shard": [shard_id],
                "splits": pa.array([splits], pa.list_(pa.struct(fields))),
            }
        )

    fields = {name: pa.int64() for name in Split._fields}
    tree_schema = f"shard string, splits array<struct<{', '.join(f'{name}: long' for name in fields)}>>"
    points = fingerprints.select(
        explode(lit(list(_HALF_MASKS))).alias("shard"), "fingerprint"
    )
    while True:
        oversized = points.groupBy("shard").count().filter(col("count") > shard_size)
        sample = lookup(points, oversized, "shard").filter(
            pmod(xxhash64("fingerprint"), "count") < _TREE_SAMPLE_SIZE
        )
        trees = checkpoint_and_cleanup(
            sample.groupBy("shard")
            .applyInArrow(fit_tree, tree_schema)
            .filter("splits[0] IS NOT NULL")
        )
        if trees.isEmpty():
            return points
        points = checkpoint_and_cleanup(
            _route_through_splits(lookup(points, trees, "shard", "left"))
        )


def _route_through_splits(points: DataFrame) -> DataFrame:
    """Route fingerprints through their shard's ``splits`` (binary heap layout), replicating those in an overlap."""
    points = points.withColumn("node", lit(0))
    node = col("node")
    split = get("splits", node)
    distance = bit_count(
        col("fingerprint").bitwiseXOR(split["vantage"]).bitwiseAND(split["mask"])
    )
    inner, outer = 2 * node + 1, 2 * node + 2
    next_nodes = (
        when(split.isNull(), array(node))
        .when(distance < split["outer_min"], array(inner))
        .when(distance > split["inner_max"], array(outer))
        .otherwise(array(inner, outer))
    )
    for _ in range(_LEVELS_PER_PASS):
        points = points.withColumn("node", explode(next_nodes))
    return points.select(concat_ws(".", "shard", "node").alias("shard"), "fingerprint")


def _build_top_levels(
    points: np.ndarray, half_mask: int, max_distance: int, max_leaf_size: float
) -> list[Split | None]:
    rng = np.random.default_rng(0)
    splits, node_points = [], [points]
    for node in range((1 << _LEVELS_PER_PASS) - 1):
        split = (
            _choose_split(node_points[node], half_mask, max_distance, rng)
            if len(node_points[node]) > max_leaf_size
            else None
        )
        splits.append(split)
        node_points += (
            split.sides(node_points[node]) if split else (points[:0], points[:0])
        )
    return splits


def _choose_split(
    points: np.ndarray, half_mask: int, max_distance: int, rng: np.random.Generator
) -> Split | None:
    """Return the split that minimizes pairwise comparisons, or None if no split reduces them enough.

    Fingerprints that are equal under ``half_mask`` can still be split on all bits, using the full overlap.
    """
    sample = (
        rng.choice(points, _NODE_SAMPLE_SIZE)
        if len(points) > _NODE_SAMPLE_SIZE
        else points
    )
    random_vantages = np.frombuffer(rng.bytes(8 * _NUM_VANTAGE_CANDIDATES), np.int64)
    vantages = np.concatenate(
        [rng.choice(sample, _NUM_VANTAGE_CANDIDATES), random_vantages]
    )
    best_split = None
    min_pairs = (1 - _MIN_SAVING) * len(sample) ** 2
    for mask, overlap in ((half_mask, max_distance // 2), (_ALL_BITS, max_distance)):
        distances = _popcount((vantages[:, None] ^ sample) & mask)
        cumulative_counts = np.cumsum(
            [np.bincount(row, minlength=65 + overlap) for row in distances], axis=1
        )
        pair_counts = (
            cumulative_counts[:, overlap:] ** 2
            + (len(sample) - cumulative_counts[:, :65]) ** 2
        )
        row, radius = np.unravel_index(pair_counts.argmin(), pair_counts.shape)
        if pair_counts[row, radius] < min_pairs:
            best_split = Split(
                int(vantages[row]), mask, int(radius) + overlap, int(radius) + 1
            )
            min_pairs = pair_counts[row, radius]
    return best_split


def _leaves(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    stack = [points]
    while stack:
        node_points = stack.pop()
        split = (
            _choose_split(node_points, half_mask, max_distance, rng)
            if len(node_points) > LEAF_SIZE
            else None
        )
        if split:
            stack += split.sides(node_points)
        else:
            yield node_points


def _component_roots(
    points: np.ndarray, half_mask: int, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each sorted point's connected component, using matches within the tree's leaves."""
    parents = np.arange(len(points))
    for leaf in _leaves(points, half_mask, max_distance):
        for start in range(0, len(leaf), LEAF_SIZE):
            block = leaf[start : start + LEAF_SIZE]
            is_match = _popcount(block[:, None] ^ leaf[start:]) <= max_distance
            if np.count_nonzero(is_match) > len(block):
                indices = np.searchsorted(points, leaf[start:])
                _union(
                    parents, *(indices[endpoints] for endpoints in np.nonzero(is_match))
                )
    return _find(parents, np.arange(len(points)))


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
