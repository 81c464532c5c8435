"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task and returns a double. This module
counts each distinct value first, then computes cumulative counts block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

from ordermart.operators.relational import filter_not_null
from ordermart.operators.windows import group_sum, over_blocks, running_sum
from ordermart.sources.scratch import materialize

# Each log-scale block spans about 1.6% of its values' magnitude, so any decimal column has at most 11,200 blocks.
_BLOCKS_PER_LOG_UNIT = 64


def rank_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and non-null numeric value, with its ``value_count`` and any extra ``aggregates``.

    To compute quantiles, group the result by ``group_cols`` again and aggregate with ``quantile``. The group
    columns must not be null.
    """
    counts = (
        filter_not_null(df, value_col)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("value_count"), *aggregates)
    )
    if aggregates:
        # The block summaries don't use these aggregates, so column pruning would make Spark compute the counts twice.
        counts = materialize(counts)
    value = col(value_col).cast("double")
    block = floor(signum(value) * log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    return over_blocks(
        counts,
        group_cols,
        [value_col],
        block,
        _at_or_below=running_sum("value_count"),
        _group_size=group_sum("value_count"),
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent``% of the group at or below it; 50 gives the lower median."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_group_size") * percent, col(value_col))
    )
