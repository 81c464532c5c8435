"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Edges that already nearly form stars, such as the output of a per-shard union-find, converge in a few iterations.
High-degree nodes are only aggregated and joined, so a component of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, posexplode

from ordermart.llm.documents import checkpoint_and_cleanup
from ordermart.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``child`` to a smaller ``parent``, map each child to the minimum node of its component."""
    while True:
        edges = checkpoint_and_cleanup(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return nodes.filter("is_child = 1 AND degree > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    with_grandparent = lookup(
        edges,
        _min_parents(edges).withColumnRenamed("child", "parent"),
        "parent",
        "left",
    )
    return with_grandparent.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its parents to its minimum parent."""
    with_min_parent = lookup(edges, _min_parents(edges), "child")
    return (
        with_min_parent.select(explode(array("child", "parent")), "least")
        .toDF("child", "parent")
        .filter("child > parent")
    )
