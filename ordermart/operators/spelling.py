"""Fuzzy matching of strings to a more frequent string within a small edit distance, without pairwise comparison.

A pattern is a string with wildcards, each matching zero or one code point. Two strings are within edit distance d if
and only if they share a pattern with d wildcards, so only the best candidate per pattern matters. No edit is needed
within the common prefix of two strings (Ukkonen, 1985). Wildcards are therefore inserted only at branch points, where
a pattern's strings diverge, and even long strings have few of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    xxhash64,
)

from ordermart.operators.joins import lookup
from ordermart.operators.relational import min_row_per_key, union_all
from ordermart.session import shuffle_partitions
from ordermart.sources.scratch import keeping_only_result, materialize


@keeping_only_result
def commonest_neighbour(texts: DataFrame, max_distance: int = 2) -> DataFrame:
    """Find the best ``neighbour`` and its edit ``distance`` for distinct (``group``, ``text``, ``uses``) rows.

    Candidates are strings in the same group with a higher frequency (``uses``), within ``max_distance`` code point
    insertions, deletions or substitutions. They are ranked by highest frequency, then smallest distance, then
    lexicographic order. Strings with no candidate are omitted.
    """
    if max_distance < 1:
        raise ValueError("max_distance must be at least 1.")
    # A pattern is stored as ``pieces``, the literal before each wildcard, and ``rest``, the suffix after the last.
    levels = [
        texts.selectExpr(
            "group",
            "text",
            "uses",
            "CAST(array() AS array<string>) AS pieces",
            "text AS rest",
        )
    ]
    for _ in range(max_distance):
        levels.append(materialize(_add_wildcard(levels[-1])))

    pattern = struct("group", "pieces", "rest")
    neg_frequency = -col("uses")
    patterns = union_all(levels[1:]).withColumns(
        {"pattern": pattern, "distance": size("pieces")}
    )
    candidates = patterns.filter("uses > 1").select(
        "pattern", neg_frequency.alias("rarity"), col("text").alias("neighbour")
    )
    matched = lookup(
        patterns,
        min_row_per_key(candidates, ["pattern"], ["rarity", "neighbour"]),
        "pattern",
    )
    more_frequent = matched.filter(col("rarity") < neg_frequency)
    return min_row_per_key(
        more_frequent, ["group", "text", "uses"], ["rarity", "distance", "neighbour"]
    ).drop("rarity")


def _add_wildcard(patterns: DataFrame) -> DataFrame:
    """Generate all patterns with one more wildcard, placed where suffixes with the same ``pieces`` diverge.

    Prefixes are compared by hash. A collision would only add an unnecessary wildcard.
    """
    hashed = patterns.withColumn("name", xxhash64("group", "pieces", "rest"))
    # Each string explodes into one row per position, so repartition regardless of input size.
    distinct_patterns = (
        hashed.drop("text", "uses")
        .repartition(shuffle_partitions(patterns.sparkSession), "name")
        .distinct()
    )
    code_points = transform(
        regexp_extract_all("rest", lit("(?s)."), 0), lambda char: F.ascii(char)
    )
    prefixes = distinct_patterns.select(
        "*", posexplode(array_append(code_points, -1)).alias("at", "next")
    )
    prefixes = prefixes.select(
        "name",
        "at",
        "next",
        xxhash64("group", "pieces", left("rest", "at")).alias("place"),
    )
    branch_points = (
        prefixes.groupBy("place")
        .agg((F.min("next") < F.max("next")).alias("forks"))
        .filter("forks")
    )
    branch_offsets = (
        lookup(prefixes, branch_points, "place", "left_semi")
        .groupBy("name")
        .agg(collect_set("at").alias("turns"))
    )

    offset = col("at")
    branches = lookup(hashed, branch_offsets, "name").withColumn("at", explode("turns"))
    variants = branches.withColumn(
        "resume", explode(sequence(offset, least(offset + 1, length("rest"))))
    )
    updates = {
        "pieces": array_append("pieces", left("rest", offset)),
        "rest": substr("rest", col("resume") + 1),
    }
    return variants.withColumns(updates).select(patterns.columns)
