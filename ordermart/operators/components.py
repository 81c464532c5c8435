"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from ordermart.operators.joins import lookup
from ordermart.sources.scratch import keeping_only_result, materialize


@keeping_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges between distinct nodes ``a`` and ``b``.

    Each component is labelled with one of its nodes. In each iteration, every node merges into whichever of
    itself and its neighbours has the lowest hash. This roughly halves even a long chain, so the graph keeps
    shrinking and the iteration count is logarithmic. High-degree nodes are aggregated or joined, never collected.
    """
    leader_mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        for side in ("a", "b"):
            edges = (
                lookup(edges, leader_mappings[-1].toDF(side, "leader"), side)
                .drop(side)
                .withColumnRenamed("leader", side)
            )
        edges = _simplify_edges(edges)

    components = leader_mappings.pop() if leader_mappings else edges
    for leaders in reversed(leader_mappings):
        resolved = lookup(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = resolved.select("node", coalesce("component", "leader"))
    return components.toDF("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    canonical_edges = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("holder")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_priority("a"), hash_priority("b")).alias("ticket"),
    )
    return candidates.groupBy("node").agg(F.min("ticket")["holder"].alias("leader"))
