"""A uniform shuffle into shards of exact sizes (Gustedt, "Randomized permutations in a coarse grained parallel
environment", 2003).

In a uniformly random permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. Sampling this communication matrix first lets each partition permute its rows locally
and send the exact count to each shard, which then permutes the rows it receives.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ordermart.sources.scratch import materialize

# Size limits for the two broadcast tables. Larger inputs get larger partitions and segments.
MATRIX_CELLS = 1 << 20
SEGMENTS = 1 << 20

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33
_ROWS_PER_SEGMENT = 64
# Beyond this many standard deviations from the mean, the tail probability is negligible at double precision.
_TAIL_DEVIATIONS = 12


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` in it. Shard sizes differ by at most one.

    Rows are materialized once and shuffled once, and each shard is spread over many tasks. Row content is never
    inspected, so nulls, long texts and duplicates need no special handling. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are overwritten. The same seed and partitioning give the same result.
    """
    if not 1 <= num_shards <= MATRIX_CELLS:
        raise ValueError(f"The number of shards must be from 1 to {MATRIX_CELLS}.")
    packed = (
        df.drop("shard", "slot")
        .select(struct("*").alias("row"))
        .coalesce(MATRIX_CELLS // num_shards)
    )
    permuted = packed.sortWithinPartitions(
        _seeded_hash(seed, monotonically_increasing_id())
    )
    # All later steps derive from the materialized tags, so a retried task can't see a different permutation.
    tagged = materialize(
        permuted.withColumn("tag", monotonically_increasing_id()), compression=None
    )
    tagged = tagged.withColumn("partition", shiftright("tag", _POSITION_BITS))

    partition_sizes = dict(sorted(tagged.groupBy("partition").count().collect()))
    total_rows = sum(partition_sizes.values())
    shard_sizes = [
        (total_rows + num_shards - 1 - shard) // num_shards
        for shard in range(num_shards)
    ]
    matrix = sample_communication_matrix(
        list(partition_sizes.values()), shard_sizes, np.random.default_rng(seed)
    )

    position = col("tag") % (1 << _POSITION_BITS)
    routed = tagged.join(
        broadcast(_build_shard_boundaries(df, list(partition_sizes), matrix)),
        "partition",
    )
    routed = routed.select(
        "row", _bisect_right(col("ends"), position, num_shards).alias("shard"), "tag"
    )
    num_segments = max(1, min(total_rows // _ROWS_PER_SEGMENT, SEGMENTS) // num_shards)
    return _permute_shards(routed, num_segments, seed).select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, target_dir: str) -> None:
    """Write one ``shard=N`` directory per shard. Reading its files in name order yields rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(target_dir)


def sample_communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample partition-to-shard row counts. Matrix rows sum to ``partition_sizes`` and columns to ``shard_sizes``."""
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    capacities = list(shard_sizes)
    for partition, unassigned in enumerate(partition_sizes):
        remaining_capacity = sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix[partition, shard] = assigned = sample_hypergeometric(
                capacity, remaining_capacity, unassigned, rng
            )
            capacities[shard] -= assigned
            unassigned -= assigned
    return matrix


def sample_hypergeometric(
    good: int, bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items among ``draws`` taken without replacement.

    NumPy's sampler is limited to a billion items. This one uses inverse transform sampling, building the CDF
    from the ratios of consecutive probabilities.
    """
    mean = draws * good // max(good + bad, 1)
    max_deviation = _TAIL_DEVIATIONS * (math.isqrt(mean) + 2)
    lower = max(0, draws - bad, mean - max_deviation)
    upper = min(good, draws, mean + max_deviation)
    k = np.arange(lower, upper, dtype=np.float64)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _seeded_hash(seed: int, *inputs: Column) -> Column:
    return xxhash64(lit(seed), *inputs)


def _build_shard_boundaries(
    df: DataFrame, partitions: Sequence[int], matrix: np.ndarray
) -> DataFrame:
    """Return each ``partition`` with the exclusive end offset of every shard's row range, as ``ends``."""
    records = [
        {"partition": partition, "ends": ends}
        for partition, ends in zip(partitions, matrix.cumsum(1).tolist())
    ]
    parsed = from_json(
        lit(json.dumps(records)), "array<struct<partition: long, ends: array<long>>>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(inline(parsed))


def _bisect_right(sorted_array: Column, value: Column, size: int) -> Column:
    """Return the index of the first element greater than ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(size.bit_length()))]), lit(0), advance
    )


def _permute_shards(routed: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Assign slots within each shard using a second seeded hash, which also splits the shard into segments."""
    hashed = routed.withColumn("draw", _seeded_hash(seed, col("shard"), col("tag")))
    hashed = hashed.withColumn("segment", pmod("draw", lit(num_segments)))
    segment_keys = ["shard", "segment"]
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - col("count")
    segment_offsets = (
        hashed.groupBy(segment_keys)
        .count()
        .select(*segment_keys, preceding_rows.alias("first_slot"))
    )
    local_index = (
        row_number().over(Window.partitionBy(segment_keys).orderBy("draw", "tag")) - 1
    )
    return hashed.join(broadcast(segment_offsets), segment_keys).withColumn(
        "slot", col("first_slot") + local_index
    )
